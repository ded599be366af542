"""Enrollment aggregation by student and school year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.schemas import STUDENT_YEAR, WITHDRAWN


def student_years(enrollments: DataFrame) -> DataFrame:
    """Return the first ``jornada`` per student and year, and whether any enrollment is ``withdrawn``."""
    return enrollments.groupBy(*STUDENT_YEAR).agg(
        F.min_by("jornada", "fila").alias("jornada"),
        F.bool_or(F.col("estado") == WITHDRAWN).alias("withdrawn"),
    )
