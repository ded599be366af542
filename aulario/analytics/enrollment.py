"""Enrollment reports: retention, withdrawal rates, and results by status and shift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.functions.scores import exact_mean, to_tenths
from aulario.functions.text import all_non_empty
from aulario.functions.times import is_calendar_year
from aulario.operators.temporal import as_of_join
from aulario.records.enrollment import student_years
from aulario.records.results import CLASS_COLUMN, grade_summary, with_performance_class
from aulario.schemas import AFTERNOON, MORNING, STUDENT_YEAR, WITHDRAWN


def cohort_retention(enrollments: DataFrame) -> DataFrame:
    """Compute enrolled and retained (not withdrawn) counts and retention by entry cohort and year."""
    valid_enrollments = enrollments.where(
        all_non_empty("id_alumno") & is_calendar_year(F.col("anio"))
    )
    # Every cohort member is enrolled in the entry year, so the maximum count is the cohort size.
    cohort_size = F.max("enrolled").over(Window.partitionBy("cohort"))
    return (
        student_years(valid_enrollments)
        .withColumn("cohort", F.min("anio").over(Window.partitionBy("id_alumno")))
        .groupBy("cohort", "anio")
        .agg(
            F.count("*").alias("enrolled"),
            F.count_if(~F.col("withdrawn")).alias("retained"),
        )
        .select(
            "cohort", "anio", cohort_size.alias("cohort_size"), "enrolled", "retained"
        )
        .withColumn("retention", F.col("retained") / F.col("cohort_size"))
    )


def withdrawal_rates(grades: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Compute the withdrawal rate by year, shift and that year's performance class."""
    yearly_enrollments = student_years(enrollments.where(all_non_empty(*STUDENT_YEAR)))
    return (
        with_performance_class(
            yearly_enrollments.join(
                grade_summary(grades, STUDENT_YEAR), list(STUDENT_YEAR), "left"
            )
        )
        .groupBy("anio", "jornada", CLASS_COLUMN)
        .agg(F.count("*").alias("students"), F.count_if("withdrawn").alias("withdrawn"))
        .withColumn("withdrawal_rate", F.col("withdrawn") / F.col("students"))
    )


def shift_comparison(grades: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Compare morning and afternoon mean scores per subject using Welch's t statistic."""
    course_totals = grades.groupBy(*STUDENT_YEAR, "asignatura").agg(
        F.count("nota").alias("scores"),
        F.sum(to_tenths()).alias("total"),
        F.sum(to_tenths() * to_tenths()).alias("squares"),
    )
    count_m, mean_m, se_squared_m = _shift_score_aggregates(MORNING)
    count_t, mean_t, se_squared_t = _shift_score_aggregates(AFTERNOON)
    return (
        course_totals.join(student_years(enrollments), list(STUDENT_YEAR))
        .groupBy("asignatura")
        .agg(
            count_m.alias("scores_m"),
            count_t.alias("scores_t"),
            mean_m.alias("mean_m"),
            mean_t.alias("mean_t"),
            F.round(
                F.try_divide(mean_m - mean_t, F.sqrt(se_squared_m + se_squared_t)), 4
            ).alias("t_statistic"),
        )
        .where((F.col("scores_m") >= 2) & (F.col("scores_t") >= 2))
    )


def _shift_score_aggregates(shift: str) -> tuple[Column, Column, Column]:
    """Return aggregate expressions for a shift's score count, mean and squared standard error."""
    count, total, sum_squares = (
        F.sum(F.when(F.col("jornada") == shift, F.col(name)))
        for name in ("scores", "total", "squares")
    )
    variance = (
        F.try_divide(sum_squares - total * F.try_divide(total, count), count - 1) / 100
    )
    return count, exact_mean(total, count), F.try_divide(variance, count)


def join_enrollment_as_of_grading(
    grades: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Join each grade to the latest enrollment for its student and year as of the grade's entry time."""
    grade_events = grades.select(
        "fila", *STUDENT_YEAR, F.col("registrado").alias("moment")
    )
    enrollment_events = enrollments.select(
        *STUDENT_YEAR,
        F.col("recibido").alias("moment"),
        F.col("fila").alias("enrollment_fila"),
        "estado",
        "jornada",
    )
    return (
        as_of_join(
            grade_events,
            enrollment_events,
            STUDENT_YEAR,
            "moment",
            left_id="fila",
            right_id="enrollment_fila",
        )
        .withColumn("after_withdrawal", F.col("estado").eqNullSafe(WITHDRAWN))
        .drop("moment")
    )
