"""Individual cleaning and consolidation steps, exposed for tracing how a value was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.functions import scores, text, times
from aulario.operators import columns, keyed
from aulario.records import cleaning, counters, documents, reports, results
from aulario.records.landed import Records
from aulario.schemas import (
    FINAL_DATASET,
    GRADES,
    REQUIRED_GRADE_FIELDS,
    SOURCES,
    STUDENT_COLUMNS,
    STUDENTS,
)
from aulario.sources.landed import read_table


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the required grade columns, raising ``ValueError`` if one is missing."""
    grades = read_table(spark, data_dir, GRADES)
    present_columns = [
        name
        for aliases in REQUIRED_GRADE_FIELDS
        for name in aliases
        if name in grades.columns
    ]
    return columns.require_columns(grades, GRADES, *REQUIRED_GRADE_FIELDS).select(
        "fila", *present_columns
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster rows with null strings replaced by ``''``."""
    return columns.fill_null_strings(read_table(spark, data_dir, STUDENTS)).select(
        *STUDENT_COLUMNS
    )


def rename_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grade's subject, resolved from either of its two source column names."""
    grades = columns.trim_text(
        read_table(spark, data_dir, GRADES), cleaning.STRIPPED_GRADE_FIELDS
    )
    return columns.rename_aliases(grades, cleaning.GRADE_ALIASES).select(
        "fila", "asignatura"
    )


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grade's raw student id and its normalized join key."""
    raw_id = F.col("id_alumno")
    return read_table(spark, data_dir, GRADES).select(
        "fila", raw_id.alias("raw_id"), text.normalize_key(raw_id).alias("id_alumno")
    )


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from roster ids, names and emails."""
    names = cleaning.STRIPPED_ROSTER_FIELDS
    return columns.trim_text(read_table(spark, data_dir, STUDENTS), names).select(
        "fila", *names
    )


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw birth date and its ISO form, which is null if parsing fails."""
    raw_date = F.col("fecha_nacimiento")
    return read_table(spark, data_dir, STUDENTS).select(
        "fila",
        raw_date.alias("raw_date"),
        times.normalize_date(raw_date).alias("fecha_nacimiento"),
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw score and its numeric value, which is null if parsing fails."""
    return Records(spark, data_dir).tidy_grades.select(
        "fila", "raw_nota", "parsed_score"
    )


def detect_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score after any rescaling of its delivery, before clamping."""
    score = scores.rescale(F.col("parsed_score"), F.col("rescaled"))
    return Records(spark, data_dir).grades.select(
        "fila", "lote", "rescaled", score.alias("score")
    )


def clamp_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each score to the grading scale and round to one decimal place, without rescaling."""
    score = scores.clamp_round(F.col("parsed_score"))
    return Records(spark, data_dir).tidy_grades.select(
        "fila", "parsed_score", score.alias("nota")
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the roster by trimmed student id, keeping the first row otherwise unchanged."""
    roster = columns.trim_text(read_table(spark, data_dir, STUDENTS), ["id_alumno"])
    return keyed.dedup_keep_first(roster, ["id_alumno"], "fila").select(
        *STUDENT_COLUMNS
    )


def grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grade metrics for each student id with grades, including ids not in the roster."""
    return results.grade_summary(Records(spark, data_dir).grades)


def pass_fail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passing and failing scores for each student id with grades."""
    return (
        Records(spark, data_dir)
        .grades.groupBy("id_alumno")
        .agg(*results.pass_fail_counts())
    )


def classify_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score and performance class for each student id with grades."""
    classified_df = results.with_performance_class(grade_summary(spark, data_dir))
    return classified_df.select("id_alumno", "promedio_general", results.CLASS_COLUMN)


def distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct students per subject."""
    return reports.distinct_students(Records(spark, data_dir).tidy_grades, "asignatura")


def join_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join students to their enrollments."""
    records = Records(spark, data_dir)
    return results.join_enrollments(records.students, records.enrollments)


def join_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join students to their grade metrics, which are null for students without grades."""
    records = Records(spark, data_dir)
    return results.join_summary(records.students, results.grade_summary(records.grades))


def nest_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student with an array of their grades in source order."""
    records = Records(spark, data_dir)
    return documents.with_grades(records.students.select("id_alumno"), records.grades)


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student with an array containing their first enrollment, if any."""
    records = Records(spark, data_dir)
    students = records.students.select("id_alumno")
    return documents.with_first_enrollment(students, records.enrollments)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source and in the final dataset."""
    records = Records(spark, data_dir)
    tables = {source: records.raw(source) for source in SOURCES}
    return counters.row_counts(
        {**tables, FINAL_DATASET: join_enrollments(spark, data_dir)}
    )
