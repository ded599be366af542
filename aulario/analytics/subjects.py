"""Subject reports: difficulty, correlations and frequent itemsets of failed subjects."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulario.functions.scores import exact_average, exact_mean, to_tenths
from aulario.functions.text import all_non_empty
from aulario.operators.columns import filter_without_pushdown
from aulario.operators.joins import lookup_join, salted_join
from aulario.records.results import filter_known_students
from aulario.schemas import COURSE, STUDENT_YEAR
from aulario.settings import PASS_MARK
from aulario.storage import materialize


def _aggregate_subject_totals(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Return the count (``scores``) and sum in tenths (``total``) per known student and non-empty subject."""
    totals = (
        filter_without_pushdown(
            grades, F.col("nota").isNotNull() & all_non_empty("id_alumno", "asignatura")
        )
        .groupBy("id_alumno", "asignatura")
        .agg(F.count("*").alias("scores"), F.sum(to_tenths()).alias("total"))
    )
    return filter_known_students(totals, students)


def estimate_subject_difficulty(
    students: DataFrame, grades: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute each subject's raw mean and its mean adjusted for student ability.

    Fits score = subject effect + student ability by alternating means. The totals are partitioned by
    student once, so if the effects are small enough to broadcast, an iteration shuffles only subject sums.
    """
    totals = (
        _aggregate_subject_totals(students, grades)
        .repartition("id_alumno")
        .sortWithinPartitions("id_alumno")
        .persist()
    )
    count, total = F.col("scores"), F.col("total")
    student_window = Window.partitionBy("id_alumno")
    ability = F.sum(total - count * F.col("level")).over(student_window) / F.sum(
        count
    ).over(student_window)

    def update_effects(totals_with_effects: DataFrame) -> DataFrame:
        return (
            totals_with_effects.withColumn("ability", ability)
            .groupBy("asignatura")
            .agg(
                F.sum(count).alias("scores"),
                exact_mean(F.sum(total), F.sum(count)).alias("raw_mean"),
                (F.sum(total - count * F.col("ability")) / F.sum(count)).alias("level"),
            )
        )

    try:
        global_mean = totals.agg(F.try_divide(F.sum(total), F.sum(count)))
        subject_stats = update_effects(totals.withColumn("level", global_mean.scalar()))
        for _ in range(iterations - 1):
            subject_effects = subject_stats.select("asignatura", "level")
            subject_stats = update_effects(
                lookup_join(
                    totals, subject_effects, ["asignatura"], split_by="id_alumno"
                )
            )
        adjusted_mean = (F.col("level") / 10).alias("adjusted_mean")
        return materialize(
            subject_stats.select("asignatura", "scores", "raw_mean", adjusted_mean)
        )
    finally:
        totals.unpersist()


def compute_subject_correlations(
    students: DataFrame, grades: DataFrame, min_students: int = 10
) -> DataFrame:
    """Compute the Pearson correlation of student means for subject pairs sharing at least ``min_students``.

    Subjects with too few students are filtered out first, so the self-join fan-out is bounded by the
    curriculum even with mistyped subject names. Pairs are aggregated map-side and never shuffled.
    """
    means = materialize(
        _aggregate_subject_totals(students, grades).select(
            "id_alumno", "asignatura", exact_mean("total", "scores").alias("mean")
        )
    )
    eligible_subjects = (
        means.groupBy("asignatura").count().where(F.col("count") >= min_students)
    )
    eligible_means = lookup_join(
        means, eligible_subjects, ["asignatura"], split_by="id_alumno"
    ).select(*means.columns)
    left, right = (
        eligible_means.toDF("id_alumno", f"subject_{side}", side) for side in "ab"
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        salted_join(
            left,
            right,
            ["id_alumno"],
            split_left_by="subject_a",
            split_right_by="subject_b",
        )
        .where(F.col("subject_a") < F.col("subject_b"))
        .groupBy("subject_a", "subject_b")
        .agg(
            F.count("*").alias("students"),
            F.when(both_have_variance, pearson).alias("correlation"),
        )
        .where(F.col("students") >= min_students)
    )


def mine_failed_subject_sets(
    students: DataFrame,
    grades: DataFrame,
    pass_mark: float = PASS_MARK,
    min_support_count: int = 5,
    min_support_percent: int = 1,
) -> DataFrame:
    """Mine frequent itemsets of subjects failed together, using parallel FP-growth.

    A transaction (counted in ``cases``) is a student-year with at least one failed subject.
    """
    failed_courses = (
        filter_without_pushdown(grades, all_non_empty(*COURSE))
        .groupBy(*COURSE)
        .agg(exact_average().alias("mean"))
        .where(F.col("mean") < pass_mark)
    )
    transactions = materialize(
        filter_known_students(failed_courses, students)
        .groupBy(*STUDENT_YEAR)
        .agg(F.collect_list("asignatura").alias("items"))
        .select("items")
    )
    num_transactions = transactions.count()
    min_freq = max(
        min_support_count, math.ceil(num_transactions * min_support_percent / 100)
    )
    # Subtract 0.5 so floating-point error can't raise the minimum count derived from minSupport.
    fp_growth = FPGrowth(minSupport=(min_freq - 0.5) / max(num_transactions, min_freq))
    itemsets = fp_growth.fit(
        transactions
        if num_transactions >= min_freq
        else transactions.where(F.lit(False))
    ).freqItemsets
    return itemsets.where(F.size("items") >= 2).select(
        F.array_join(F.sort_array("items"), "|").alias("subjects"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("cases"),
        F.try_divide("freq", F.lit(num_transactions)).alias("support"),
    )
