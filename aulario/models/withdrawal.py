"""Predict a student's risk of withdrawing during a school year from first-term data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.functions.scores import credible, exact_average
from aulario.functions.text import all_non_empty
from aulario.functions.times import is_calendar_year
from aulario.models.linear import LinearModel, fit_classifier
from aulario.records.enrollment import student_years
from aulario.schemas import NIGHT, STUDENT_YEAR

# Withdrawals are rare, so with data from only a few schools, extra features add more noise than signal.
FEATURES = ("first_term_mean", "credible_mean", "night_shift")


def examples(grades: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Build one row of ``FEATURES`` and the ``withdrawn`` label per student and year with a first-term score.

    Features use only the first term and the shift of the year's first enrollment.
    """
    score = F.col("nota")
    first_term_df = (
        grades.where((F.col("periodo") == "1") & score.isNotNull())
        .groupBy(*STUDENT_YEAR)
        .agg(
            exact_average().alias("first_term_mean"),
            F.coalesce(exact_average(credible(score)), exact_average()).alias(
                "credible_mean"
            ),
        )
    )
    valid_enrollments = enrollments.where(
        all_non_empty("id_alumno") & is_calendar_year(F.col("anio"))
    )
    return (
        student_years(valid_enrollments)
        .withColumn("night_shift", (F.col("jornada") == NIGHT).cast("double"))
        .join(first_term_df, list(STUDENT_YEAR))
        .select(*STUDENT_YEAR, "withdrawn", *FEATURES)
    )


def train(examples_df: DataFrame, year: str) -> LinearModel:
    """Fit a withdrawal classifier on the examples from years before ``year``."""
    return fit_classifier(
        examples_df.where(F.col("anio") < year), FEATURES, F.col("withdrawn")
    )


def predict(examples_df: DataFrame, year: str, model: LinearModel) -> DataFrame:
    """Return the withdrawal probability and actual outcome for each student in ``year``."""
    return examples_df.where(F.col("anio") == year).select(
        "id_alumno",
        "first_term_mean",
        "withdrawn",
        model.probability().alias("probability"),
    )
