"""Student performance trends across terms and years."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aulario.functions.scores import (
    UNGRADED,
    classify_bands,
    round_half_even,
    rounded_average,
    rounded_mean,
    to_tenths,
)
from aulario.functions.times import is_calendar_year
from aulario.operators.columns import filter_without_pushdown
from aulario.records.results import filter_known_students
from aulario.schemas import STUDENT_YEAR, TERMS
from aulario.settings import PASS_MARK


def _has_score_and_valid_year() -> Column:
    return F.col("nota").isNotNull() & is_calendar_year(F.col("anio"))


def _student_term_window() -> WindowSpec:
    return Window.partitionBy("id_alumno").orderBy("anio", "periodo")


def compute_term_trend(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Compute each student's term mean, running mean and change from their previous term."""
    term_totals = (
        filter_without_pushdown(
            grades, _has_score_and_valid_year() & F.col("periodo").isin(*TERMS)
        )
        .groupBy(*STUDENT_YEAR, "periodo")
        .agg(F.count("*").alias("scores"), F.sum(to_tenths()).alias("total"))
    )
    term_window = _student_term_window()
    term_mean = rounded_mean(F.col("total"), F.col("scores"))
    running_mean = rounded_mean(
        F.sum("total").over(term_window), F.sum("scores").over(term_window)
    )
    return filter_known_students(term_totals, students).select(
        *STUDENT_YEAR,
        "periodo",
        "scores",
        term_mean.alias("term_mean"),
        running_mean.alias("running_mean"),
        round_half_even(term_mean - F.lag(term_mean).over(term_window), 2).alias(
            "mean_change"
        ),
    )


def find_failing_streaks(
    trend: DataFrame, pass_mark: float = PASS_MARK, min_terms: int = 2
) -> DataFrame:
    """Find consecutive failing terms in ``compute_term_trend`` output. A term without scores ends a streak."""
    term = F.struct("anio", "periodo")
    term_number = F.col("anio").cast("int") * len(TERMS) + F.col("periodo").cast("int")
    return (
        trend.withColumn(
            "is_last", F.lead("anio").over(_student_term_window()).isNull()
        )
        .where(F.col("term_mean") < pass_mark)
        # Gaps and islands: term number minus row number is constant across consecutive failing terms.
        .withColumn("streak", term_number - F.row_number().over(_student_term_window()))
        .groupBy("id_alumno", "streak")
        .agg(
            F.min(term)["anio"].alias("start_anio"),
            F.min(term)["periodo"].alias("start_periodo"),
            F.max(term)["anio"].alias("end_anio"),
            F.max(term)["periodo"].alias("end_periodo"),
            F.count("*").alias("terms"),
            F.min("term_mean").alias("lowest_mean"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .where(F.col("terms") >= min_terms)
        .drop("streak")
    )


def class_transitions(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Compute student counts and shares for year-over-year transitions between performance classes."""
    yearly_classes = (
        filter_without_pushdown(grades, _has_score_and_valid_year())
        .groupBy(*STUDENT_YEAR)
        .agg(classify_bands(rounded_average()).alias("from_class"))
    )
    year = F.col("anio").cast("int")
    year_window = Window.partitionBy("id_alumno").orderBy("anio")
    to_class = F.when(
        F.lead(year).over(year_window) == year + 1,
        F.lead("from_class").over(year_window),
    )
    from_class_size = F.sum("students").over(Window.partitionBy("anio", "from_class"))
    return (
        filter_known_students(yearly_classes, students)
        .withColumn("to_class", to_class.otherwise(UNGRADED))
        .groupBy("anio", "from_class", "to_class")
        .agg(F.count("*").alias("students"))
        .withColumn("share", F.col("students") / from_class_size)
    )
