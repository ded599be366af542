"""Compute per-student grade indicators and join them to the roster to build the final dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.functions.scores import classify_bands, rounded_mean, to_tenths
from aulario.operators.columns import suffix_overlapping_columns
from aulario.operators.joins import salted_join
from aulario.schemas import ENROLLMENT_FIELDS
from aulario.settings import PASS_MARK

INDICATORS = (
    "promedio_general",
    "nota_minima",
    "nota_maxima",
    "asignaturas_cursadas",
    "aprobadas",
    "reprobadas",
)
CLASS_COLUMN = "clasificacion_rendimiento"
RESULT_COLUMNS = (*INDICATORS, CLASS_COLUMN)

# Columns that ``final_dataset`` adds to the roster.
JOINED_COLUMNS = ("anio", "estado", "jornada", *RESULT_COLUMNS)

# Aggregate function used to merge each grade total across batches.
_MERGE_FUNCTION_BY_TOTAL = {
    "total_tenths": F.sum,
    "scores": F.sum,
    "nota_minima": F.min,
    "nota_maxima": F.max,
    "asignaturas_cursadas": F.sum,
    "aprobadas": F.sum,
    "reprobadas": F.sum,
}
TOTAL_COLUMNS = tuple(_MERGE_FUNCTION_BY_TOTAL)


def pass_fail_counts(
    pass_mark: float | Column = PASS_MARK, score_col: str = "nota"
) -> list[Column]:
    """Return aggregate expressions that count passing and failing scores, excluding nulls."""
    return [
        F.count_if(F.col(score_col) >= pass_mark).alias("aprobadas"),
        F.count_if(F.col(score_col) < pass_mark).alias("reprobadas"),
    ]


def grade_totals(
    pass_mark: float | Column = PASS_MARK, score_col: str = "nota"
) -> list[Column]:
    """Return expressions that aggregate cleaned grades into the ``TOTAL_COLUMNS`` used to derive indicators."""
    return [
        F.sum(to_tenths(score_col)).alias("total_tenths"),
        F.count(score_col).alias("scores"),
        F.min(score_col).alias("nota_minima"),
        F.max(score_col).alias("nota_maxima"),
        F.count("*").alias("asignaturas_cursadas"),
        *pass_fail_counts(pass_mark, score_col),
    ]


def weighted_grade_totals(pass_mark: float, count_col: str) -> list[Column]:
    """Return expressions that aggregate distinct scores, weighted by ``count_col``, into ``TOTAL_COLUMNS``."""
    score = F.col("nota")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    return [
        F.sum(to_tenths() * F.col(count_col)).alias("total_tenths"),
        count_rows_where(score.isNotNull()).alias("scores"),
        F.min(score).alias("nota_minima"),
        F.max(score).alias("nota_maxima"),
        F.sum(count_col).alias("asignaturas_cursadas"),
        count_rows_where(score >= pass_mark).alias("aprobadas"),
        count_rows_where(score < pass_mark).alias("reprobadas"),
    ]


def merged_totals() -> list[Column]:
    """Return aggregate expressions that merge partial totals into ``TOTAL_COLUMNS``."""
    return [
        merge_fn(name).alias(name)
        for name, merge_fn in _MERGE_FUNCTION_BY_TOTAL.items()
    ]


def with_mean(totals: DataFrame) -> DataFrame:
    """Convert ``TOTAL_COLUMNS`` to ``INDICATORS`` by replacing the score sum and count with the mean."""
    mean = rounded_mean(F.col("total_tenths"), F.col("scores"))
    return totals.withColumn("promedio_general", mean).drop("total_tenths", "scores")


def with_performance_class(df: DataFrame) -> DataFrame:
    return df.withColumn(CLASS_COLUMN, classify_bands(F.col("promedio_general")))


def grade_summary(
    grades: DataFrame,
    keys: Sequence[str] = ("id_alumno",),
    pass_mark: float | Column = PASS_MARK,
) -> DataFrame:
    """Compute ``INDICATORS`` per key. ``asignaturas_cursadas`` counts all rows, including null scores."""
    totals = grades.groupBy(*keys).agg(*grade_totals(pass_mark))
    return with_mean(totals).select(*keys, *INDICATORS)


def join_summary(students: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join students to their ``grade_summary``. Students without grades get null indicators."""
    return students.join(summary, "id_alumno", "left")


def student_results(
    students: DataFrame,
    grades: DataFrame,
    pass_mark: float = PASS_MARK,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Return all students with their grade indicators and performance class.

    Grades are aggregated before the join to the roster, so a hot id shuffles only one row per
    input partition. Pass a precomputed ``grade_summary`` as ``summary`` to reuse it.
    """
    if summary is None:
        summary = grade_summary(grades, pass_mark=pass_mark)
    return with_performance_class(join_summary(students, summary))


def join_enrollments(students: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Left join students to enrollments. Overlapping column names get ``_x`` and ``_y`` suffixes."""
    enrollment_rows = enrollments.select(
        *ENROLLMENT_FIELDS, F.col("fila").alias("enrollment_fila")
    )
    left, right = suffix_overlapping_columns(students, enrollment_rows, ["id_alumno"])
    return salted_join(
        left, right, ["id_alumno"], "left", split_right_by="enrollment_fila"
    )


def final_dataset(
    students: DataFrame,
    grades: DataFrame,
    enrollments: DataFrame,
    pass_mark: float = PASS_MARK,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Return one row per student and enrollment, with roster, enrollment and ``student_results`` columns."""
    results = student_results(students.drop("fila"), grades, pass_mark, summary)
    joined = join_enrollments(results, enrollments).drop("enrollment_fila")
    return joined.select(*joined.drop(*RESULT_COLUMNS).columns, *RESULT_COLUMNS)


def join_three_way(
    students: DataFrame, grades: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Left join students to enrollments and grades, giving one row per student, enrollment and grade."""
    student_enrollments = join_enrollments(
        students.select("id_alumno", "nombre", "apellido"), enrollments
    )
    return salted_join(
        student_enrollments.select(
            "id_alumno",
            "nombre",
            "apellido",
            "enrollment_fila",
            "anio",
            "estado",
            "jornada",
        ),
        grades.select(
            "id_alumno",
            F.col("fila").alias("grade_fila"),
            "asignatura",
            "periodo",
            "nota",
        ),
        ["id_alumno"],
        "left",
        split_left_by="enrollment_fila",
        split_right_by="grade_fila",
    )


def filter_known_students(df: DataFrame, students: DataFrame) -> DataFrame:
    """Keep rows whose student is in the roster. Aggregate ``df`` first, as the join shuffles by student."""
    return df.join(students.select("id_alumno"), "id_alumno")


def find_changed_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return students in ``new`` who aren't in ``old``, or whose mean, grade count or class changed."""
    compared_columns = {
        "mean": "promedio_general",
        "grades": "asignaturas_cursadas",
        "class": CLASS_COLUMN,
    }
    before, after = (
        df.select("id_alumno", F.struct(*compared_columns.values()).alias(side))
        for side, df in (("old", old), ("new", new))
    )
    return (
        after.join(before, "id_alumno", "left")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "id_alumno",
            F.when(F.col("old").isNull(), "new")
            .otherwise("changed")
            .alias("change_type"),
            *(
                F.col(side)[name].alias(f"{side}_{label}")
                for label, name in compared_columns.items()
                for side in ("old", "new")
            ),
        )
    )
