"""Approximate distinct student counts using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.functions.times import month_start

# 2^14 registers: a standard error of 0.8% in at most 16 kB per sketch.
HLL_LG_CONFIG_K = 14


def _student_sketch() -> Column:
    # Hash IDs first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("id_alumno"), HLL_LG_CONFIG_K)


def _estimate_cardinality(sketch: Column) -> Column:
    # The self-union forces a register-only estimate, which is independent of input row order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_students_per_subject(grades: DataFrame) -> DataFrame:
    """Return the exact grade row count and approximate distinct student count per subject and year."""
    return grades.groupBy("asignatura", "anio").agg(
        F.count("*").alias("grade_rows"),
        _estimate_cardinality(_student_sketch()).alias("approx_students"),
    )


def build_monthly_sketches(grades: DataFrame) -> DataFrame:
    """Build one sketch of student IDs per subject and month received."""
    month = month_start(F.col("recibido")).alias("month_start")
    return grades.groupBy("asignatura", month).agg(_student_sketch().alias("sketch"))


def students_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct students per subject from ``build_monthly_sketches`` output.

    A month may have multiple sketches, for example when each load appends its own.
    """
    cumulative_window = Window.partitionBy("asignatura").orderBy("month_start")
    return (
        sketches.groupBy("asignatura", "month_start")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .withColumn("so_far", F.hll_union_agg("sketch").over(cumulative_window))
        .select(
            "asignatura",
            "month_start",
            _estimate_cardinality(F.col("sketch")).alias("month_students"),
            _estimate_cardinality(F.col("so_far")).alias("students_to_date"),
        )
    )
