"""Cleaning rules for rosters, grades and enrollments, read from either tables or files.

The ``fila`` column defines source order and can be of any orderable type. Columns that a rule
doesn't reference pass through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.functions import scores
from aulario.functions.text import is_blank
from aulario.functions.times import normalize_date
from aulario.operators.columns import (
    add_missing_columns,
    fill_null_strings,
    rename_aliases,
    require_columns,
    trim_text,
)
from aulario.operators.joins import lookup_join
from aulario.operators.keyed import dedup_keep_first
from aulario.operators.skew import get_hot_key_threshold
from aulario.schemas import (
    ENROLLMENT_FIELDS,
    GRADES,
    REQUIRED_GRADE_FIELDS,
    ROSTER_FIELDS,
    STUDENTS,
)
from aulario.settings import DEFAULTS, Settings

STRIPPED_ROSTER_FIELDS = ("id_alumno", "nombre", "apellido", "correo")
STRIPPED_GRADE_FIELDS = ("id_alumno", "asignatura", "materia", "periodo", "anio")
GRADE_ALIASES = {"materia": "asignatura"}


def normalize_students(roster: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Normalize roster rows without dropping any. ``bad_date`` flags unparseable birth dates."""
    df = add_missing_columns(
        require_columns(roster, STUDENTS, "id_alumno"), ROSTER_FIELDS
    )
    raw_date = F.col("fecha_nacimiento")
    parsed_date = F.col("_birth_date")
    return (
        trim_text(fill_null_strings(df), STRIPPED_ROSTER_FIELDS)
        .withColumn("_birth_date", normalize_date(raw_date, settings.date_formats))
        .withColumns(
            {
                "fecha_nacimiento": parsed_date,
                "bad_date": parsed_date.isNull() & ~is_blank(raw_date),
            }
        )
        .drop("_birth_date")
    )


def clean_students(roster: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Normalize and deduplicate the roster, keeping each student's first row in source order."""
    return dedup_keep_first(normalize_students(roster, settings), ["id_alumno"], "fila")


def clean_enrollments(enrollments: DataFrame) -> DataFrame:
    """Add missing enrollment columns and trim text so that join keys match students and grades."""
    return trim_text(
        add_missing_columns(enrollments, ENROLLMENT_FIELDS), ENROLLMENT_FIELDS
    )


def tidy_grades(grades: DataFrame) -> DataFrame:
    """Apply the stateless, row-level cleaning steps, which also work on streaming DataFrames.

    Replaces ``nota`` with ``raw_nota`` (the original text) and ``parsed_score`` (its numeric value).
    """
    df = add_missing_columns(
        require_columns(grades, GRADES, *REQUIRED_GRADE_FIELDS), ["periodo"]
    )
    raw_score = F.col("nota").cast("string")
    return (
        rename_aliases(trim_text(df, STRIPPED_GRADE_FIELDS), GRADE_ALIASES)
        .withColumns(
            {"raw_nota": raw_score, "parsed_score": scores.coerce_numeric(raw_score)}
        )
        .drop("nota")
    )


def is_bad_score() -> Column:
    """Return a predicate for tidy grades whose raw score is neither blank nor numeric."""
    return F.col("parsed_score").isNull() & ~is_blank(F.col("raw_nota"))


def delivery_ceiling() -> Column:
    """Return an aggregate expression for the ``scale_ceiling`` of a group of tidy grades."""
    return F.max(scores.scale_ceiling(F.col("parsed_score"))).alias("scale_ceiling")


def detect_rescale(
    grades: DataFrame,
    settings: Settings = DEFAULTS,
    delivery: str | None = "lote",
    *,
    whole: DataFrame | None = None,
) -> DataFrame:
    """Add a ``rescaled`` flag to tidy grades, marking scores to be treated as percentages.

    In ``auto`` mode the scale is detected per ``delivery`` from all of its scores; ``None`` treats the
    table as one delivery. Records from grade files already include their delivery's ``scale_ceiling``.
    If ``grades`` is a subset, pass the full dataset as ``whole``.
    """
    whole = grades if whole is None else whole
    is_percent = scores.looks_like_percent(F.col("scale_ceiling"), settings.top_score)
    if settings.scale_mode != "auto":
        return grades.withColumn("rescaled", F.lit(settings.scale_mode == "percent"))
    if "scale_ceiling" in grades.columns:
        return grades.withColumn("rescaled", is_percent).drop("scale_ceiling")
    if delivery is None:
        rescale_flag = whole.agg(delivery_ceiling()).select(is_percent)
        return grades.withColumn("rescaled", rescale_flag.scalar())
    grades_with_ceiling = with_scale_ceilings(
        grades, whole, delivery, settings.top_score
    )
    return grades_with_ceiling.withColumn("rescaled", is_percent.eqNullSafe(True)).drop(
        "scale_ceiling"
    )


def with_scale_ceilings(
    grades: DataFrame, whole: DataFrame, delivery: str, top_score: float
) -> DataFrame:
    """Add each delivery's ``scale_ceiling`` from ``whole``. It may be null for non-percentage deliveries.

    The same aggregation counts rows per delivery, so splitting hot keys needs no extra scan.
    """
    is_hot_key = F.col("_rows") > get_hot_key_threshold(grades.sparkSession)
    delivery_stats = (
        whole.groupBy(delivery)
        .agg(delivery_ceiling(), F.count("*").alias("_rows"))
        .where(
            scores.looks_like_percent(F.col("scale_ceiling"), top_score) | is_hot_key
        )
    )
    return lookup_join(
        grades, delivery_stats, [delivery], "left", split_by="fila", counted_in="_rows"
    )


def normalize_score(
    is_percent: bool | Column, top_score: float | Column = DEFAULTS.top_score
) -> Column:
    """Rescale ``parsed_score`` if it is a percentage, then clamp and round it."""
    scaled_score = scores.rescale(F.col("parsed_score"), F.lit(is_percent), top_score)
    return scores.clamp_round(scaled_score, top_score)


def clean_grades(
    grades: DataFrame, settings: Settings = DEFAULTS, delivery: str | None = "lote"
) -> DataFrame:
    """Clean grades and normalize ``nota`` to the configured scale. Non-numeric scores become null."""
    flagged_grades = detect_rescale(tidy_grades(grades), settings, delivery)
    return flagged_grades.withColumn(
        "nota", normalize_score(F.col("rescaled"), settings.top_score)
    )
