"""Predict a student's final-term score in a subject from the three preceding terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulario.functions.scores import (
    credible,
    exact_average,
    exact_mean,
    to_tenths,
    clamp_score,
)
from aulario.functions.text import all_non_empty
from aulario.functions.times import is_calendar_year
from aulario.models.linear import LinearModel, fit_regression
from aulario.operators.columns import filter_without_pushdown
from aulario.schemas import COURSE, STUDENT_YEAR, TERMS
from aulario.settings import TOP_SCORE

FEATURES = ("earlier_mean", "credible_mean", "latest_mean", "student_mean")


def build_examples(grades: DataFrame) -> DataFrame:
    """Build one row of ``FEATURES`` and ``actual`` per course with a score before the final term.

    ``actual`` is the final-term mean, or null if not yet available. No feature depends on it.
    ``student_mean`` averages the credible earlier scores across all the student's courses in that year.
    """
    term_groups = {"earlier": TERMS[:-1], "latest": TERMS[-2:-1], "last": TERMS[-1:]}
    score_cols = {
        name: F.when(F.col("periodo").isin(*term_groups[name]), F.col("nota"))
        for name in term_groups
    }
    student_window = Window.partitionBy(*STUDENT_YEAR)
    student_mean = exact_mean(
        F.sum("total").over(student_window), F.sum("scores").over(student_window)
    )
    return (
        filter_without_pushdown(
            grades, all_non_empty(*COURSE) & is_calendar_year(F.col("anio"))
        )
        .withColumns(score_cols)
        .withColumn("credible", credible(F.col("earlier")))
        .groupBy(*COURSE)
        .agg(
            F.sum(to_tenths("credible")).alias("total"),
            F.count("credible").alias("scores"),
            exact_average("earlier").alias("earlier_mean"),
            exact_average("latest").alias("latest_mean"),
            exact_average("last").alias("actual"),
        )
        .dropna(subset=["earlier_mean"])
        .withColumn("student_mean", F.coalesce(student_mean, "earlier_mean"))
        .withColumn(
            "credible_mean", F.coalesce(exact_mean("total", "scores"), "student_mean")
        )
        .withColumn("latest_mean", F.coalesce("latest_mean", "earlier_mean"))
        .select(*COURSE, *FEATURES, "actual")
    )


def train(examples_df: DataFrame, year: str) -> LinearModel:
    """Fit the change from the earlier mean to the final-term mean on completed courses before ``year``."""
    train_df = examples_df.where((F.col("anio") < year) & F.col("actual").isNotNull())
    return fit_regression(train_df, FEATURES, F.col("actual") - F.col("earlier_mean"))


def predict(
    examples_df: DataFrame, year: str, model: LinearModel, max_score: float = TOP_SCORE
) -> DataFrame:
    """Return each course in ``year`` with its ``predicted`` final-term score."""
    predicted = clamp_score(F.col("earlier_mean") + model.value(), max_score)
    return examples_df.where(F.col("anio") == year).select(
        "id_alumno",
        "asignatura",
        "earlier_mean",
        "actual",
        predicted.alias("predicted"),
    )
