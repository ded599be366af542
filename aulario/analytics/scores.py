"""Score distributions by subject, year and level."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.functions.scores import exact_mean, to_tenths
from aulario.functions.text import or_empty
from aulario.operators.joins import lookup_join
from aulario.operators.percentiles import histogram
from aulario.records.results import grade_totals, merged_totals
from aulario.schemas import COURSE
from aulario.settings import PASS_MARK
from aulario.storage import materialize

NUM_SCORE_BINS = 5


def grade_cube(
    students: DataFrame, grades: DataFrame, pass_mark: float = PASS_MARK
) -> DataFrame:
    """Aggregate grade metrics and exact student counts by subject, year and level, with all subtotals.

    Rolled-up dimensions are null, and grades with no matching student have the level ``''``.

    A cube with a distinct count would shuffle every grade eight times. Instead, each student's first
    course overall, per subject and per year is flagged, which makes the distinct counts additive.
    """
    course_totals = (
        grades.groupBy(*COURSE)
        .agg(*grade_totals(pass_mark))
        .repartition("id_alumno")
        .join(students.select("id_alumno", "grado"), "id_alumno", "left")
        .withColumn("grado", or_empty(F.col("grado")))
    )
    subject_window, year_window = (
        Window.partitionBy("id_alumno").orderBy(*order_cols)
        for order_cols in (("asignatura", "anio"), ("anio", "asignatura"))
    )
    first_row_flags = {
        "in_all": F.lag("asignatura").over(subject_window).isNull(),
        "in_subject": ~F.lag("asignatura")
        .over(subject_window)
        .eqNullSafe(F.col("asignatura")),
        "in_year": ~F.lag("anio").over(year_window).eqNullSafe(F.col("anio")),
        "in_course": F.lit(True),
    }
    is_subject_rollup, is_year_rollup = (
        F.grouping(name) == 1 for name in ("asignatura", "anio")
    )
    distinct_students = (
        F.when(is_subject_rollup & is_year_rollup, F.sum("in_all"))
        .when(is_year_rollup, F.sum("in_subject"))
        .when(is_subject_rollup, F.sum("in_year"))
        .otherwise(F.sum("in_course"))
    )
    dimensions = ["asignatura", "anio", "grado"]
    return (
        course_totals.withColumns(first_row_flags)
        .groupBy(*dimensions)
        .agg(
            *merged_totals(),
            *(F.count_if(name).alias(name) for name in first_row_flags),
        )
        .cube(*dimensions)
        .agg(
            F.sum("asignaturas_cursadas").alias("grade_rows"),
            distinct_students.alias("students"),
            exact_mean(F.sum("total_tenths"), F.sum("scores")).alias("mean_score"),
            F.sum("aprobadas").alias("passed"),
            F.sum("reprobadas").alias("failed"),
        )
    )


def compute_score_distribution(grades: DataFrame) -> DataFrame:
    """Compute exact score quartiles, the mode and a histogram with one-point bins per subject and year."""
    score, count = F.col("nota"), F.col("count")

    def score_at(position: Column) -> Column:
        return F.max(F.when(F.col("below") <= position, score))

    def compute_quartile(quartile: int) -> Column:
        position = (F.col("total") - 1) * (quartile / 4)
        low = score_at(F.floor(position))
        high = score_at(F.ceil(position))
        return (low + (high - low) * F.max(position % 1)).alias(f"q{quartile}")

    def count_in_bin(bin_index: int) -> Column:
        is_in_bin = F.least(F.floor(score), F.lit(NUM_SCORE_BINS - 1)) == bin_index
        return F.sum(F.when(is_in_bin, count).otherwise(0)).alias(f"band_{bin_index}")

    group_keys = ["asignatura", "anio"]
    return (
        histogram(grades.where(score.isNotNull()), group_keys, "nota")
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("scores"),
            *map(compute_quartile, (1, 2, 3)),
            F.min_by(score, F.struct(-count, score)).alias("mode_score"),
            *map(count_in_bin, range(NUM_SCORE_BINS)),
        )
    )


def standardized_scores(grades: DataFrame) -> DataFrame:
    """Compute each score's T-score and percentile rank within its subject, year and term.

    Both are computed once per distinct score in a peer group and then joined back to the grades.
    """
    peer_keys = ["asignatura", "anio", "periodo"]
    peer_window = Window.partitionBy(*peer_keys)
    scored_grades = materialize(
        grades.select("fila", "id_alumno", *peer_keys, "nota")
    ).dropna(subset="nota")
    count = F.col("count")
    total = F.col("total")
    deviation = F.col("deviation")
    stddev = F.sqrt(F.sum(count * deviation * deviation).over(peer_window) / total)
    score_lookup = (
        histogram(scored_grades, peer_keys, "nota")
        .withColumn(
            "deviation",
            to_tenths() - F.sum(count * to_tenths()).over(peer_window) / total,
        )
        .select(
            *peer_keys,
            "nota",
            count,
            total.alias("peers"),
            (50 + 10 * F.try_divide(deviation, stddev)).alias("t_score"),
            (100 * (F.col("below") + count / 2) / total).alias("percentile_rank"),
        )
    )
    return lookup_join(
        scored_grades,
        score_lookup,
        [*peer_keys, "nota"],
        split_by="fila",
        counted_in="count",
    ).select("fila", "id_alumno", "nota", "peers", "t_score", "percentile_rank")
