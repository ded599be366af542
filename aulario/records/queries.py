"""Queries that build cleaned tables, the final dataset and reports from the landed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.records import cleaning, profiles, results
from aulario.records.landed import Records
from aulario.schemas import ENROLLMENT_COLUMNS, GRADE_COLUMNS, PROFILES, STUDENTS
from aulario.sources.landed import read_table
from aulario.storage import create_scratch_folder


def clean_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's first roster row, with trimmed text and an ISO birth date."""
    return Records(spark, data_dir).students


def clean_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all grades on the 0 to 5 scale, rescaling deliveries sent as percentages."""
    return Records(spark, data_dir).grades.select(*GRADE_COLUMNS)


def clean_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all enrollments, with text trimmed so that join keys match students and grades."""
    return Records(spark, data_dir).enrollments.select(*ENROLLMENT_COLUMNS)


def final_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per student and enrollment, with grade indicators and performance class."""
    records = Records(spark, data_dir)
    return results.final_dataset(records.students, records.grades, records.enrollments)


def join_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join students to their enrollments and grades for row-level analysis."""
    records = Records(spark, data_dir)
    return results.join_three_way(records.students, records.grades, records.enrollments)


def configured_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's results under every valid settings profile."""
    records = Records(spark, data_dir)
    settings_by_profile = profiles.read_profiles(read_table(spark, data_dir, PROFILES))
    return profiles.results_by_profile(
        records.students, records.tidy_grades, settings_by_profile
    ).select(
        "perfil",
        "id_alumno",
        "promedio_general",
        "aprobadas",
        "reprobadas",
        results.CLASS_COLUMN,
    )


def rescale_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every score under each scale mode: auto (detected table-wide), native and percent."""
    flagged_grades = cleaning.detect_rescale(
        Records(spark, data_dir).tidy_grades, delivery=None
    )
    return flagged_grades.select(
        "fila",
        # Adding zero normalizes -0.0 to 0.0.
        (F.col("parsed_score") + 0.0).alias("parsed_score"),
        cleaning.normalize_score(F.col("rescaled")).alias("nota_auto"),
        cleaning.normalize_score(False).alias("nota_native"),
        cleaning.normalize_score(True).alias("nota_percent"),
    )
