"""Data quality reports on the landed tables and source files."""

from pyspark.sql import DataFrame, SparkSession

from aulario.quality import files, grades, ids, values
from aulario.records.landed import Records
from aulario.schemas import GRADES, SOURCES
from aulario.sinks.tables import StoredTable
from aulario.sources.deliveries import InputFolders
from aulario.sources.landed import read_table
from aulario.storage import create_scratch_folder


def source_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's validation status, failure type and record count."""
    inputs = InputFolders.landed(data_dir)
    parsed = {source: inputs.parsed(spark, source) for source in SOURCES}
    return files.get_file_verdicts(parsed).drop("reason")


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resent files, whose grades and enrollments would be double-counted."""
    inputs = InputFolders.landed(data_dir)
    return files.find_resent_files(
        {source: inputs.files(spark, source) for source in SOURCES}
    )


def source_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column names in source files to detect schema drift (renamed or extra columns)."""
    inputs = InputFolders.landed(data_dir)
    return files.summarize_column_drift(
        {source: inputs.parsed(spark, source) for source in files.EXPECTED_COLUMNS}
    )


def bad_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every value that cleaning drops, nulls or clamps, so that schools can correct it."""
    violations = values.find_bad_values(
        *(read_table(spark, data_dir, source) for source in SOURCES)
    )
    return StoredTable(create_scratch_folder(spark, "quarantine")).replace(violations)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column: null, blank, padded and distinct counts, and most frequent value."""
    return values.column_profile(
        {source: read_table(spark, data_dir, source) for source in SOURCES}
    )


def subject_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each subject spelling to a canonical one, so that reports can group variants together."""
    return values.find_spelling_variants(Records(spark, data_dir).tidy_grades)


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan ids excluded from the final dataset, and students without grades or enrollments."""
    records = Records(spark, data_dir)
    return ids.find_orphan_records(
        records.roster_rows, records.tidy_grades, records.enrollments
    )


def duplicate_student_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether duplicate roster rows match or conflict with the row that deduplication keeps."""
    return ids.find_duplicate_conflicts(Records(spark, data_dir).roster_rows)


def heavy_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids with a disproportionate share of grades, such as placeholders, which skew joins."""
    return ids.find_heavy_hitter_ids(Records(spark, data_dir).tidy_grades)


def scale_decision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries whose scale was probably misdetected, and report the effect on pass counts."""
    return grades.audit_scale_decisions(Records(spark, data_dir).tidy_grades)


def missing_term_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing term scores for enrolled students."""
    records = Records(spark, data_dir)
    return grades.find_missing_terms(records.tidy_grades, records.enrollments)


def grade_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between grade entry and ingestion, by month."""
    return grades.summarize_arrival_lag(read_table(spark, data_dir, GRADES))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of each subject's grades for manual checks against gradebooks."""
    return grades.sample_grades_for_audit(Records(spark, data_dir).tidy_grades)
