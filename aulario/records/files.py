"""Load and clean records from source files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.operators.keyed import dedup_keep_first
from aulario.records import cleaning
from aulario.records.extras import get_extra_column_names, flatten_extras
from aulario.schemas import (
    ENROLLMENT_FIELDS,
    ENROLLMENTS,
    GRADES,
    ROSTER_FIELDS,
    STUDENTS,
)
from aulario.settings import DEFAULTS, Settings
from aulario.sources import verdicts
from aulario.sources.deliveries import expand_files, read_unpacked_files
from aulario.storage import materialize

logger = logging.getLogger(__name__)

# Columns of the cleaned tables loaded from files. ``extras`` is a map of any other source columns.
TABLE_COLUMNS = {
    STUDENTS: (*ROSTER_FIELDS, "extras", "fila"),
    GRADES: ("id_alumno", "asignatura", "periodo", "nota", "extras", "fila"),
    ENROLLMENTS: (*ENROLLMENT_FIELDS, "fila"),
}


def clean_expanded_records(
    source: str, expanded: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean the output of a reader's ``expand``, preserving the file metadata rows."""
    if source == STUDENTS:
        # Key metadata rows by file id so that they are never dropped as duplicate students.
        file_key = F.when(F.col("record_no").isNull(), F.col("archivo_id"))
        normalized = cleaning.normalize_students(expanded, settings).withColumn(
            "_file", file_key
        )
        deduplicated = dedup_keep_first(
            normalized, ["id_alumno", "_file"], "archivo_id", "record_no"
        )
        return deduplicated.drop("_file")
    if source == GRADES:
        return cleaning.clean_grades(expanded, settings)
    return cleaning.clean_enrollments(expanded)


def select_clean_records(source: str, cleaned: DataFrame) -> DataFrame:
    """Select the data rows and ``TABLE_COLUMNS`` from the output of ``clean_expanded_records``."""
    return verdicts.select_record_rows(cleaned).select(*TABLE_COLUMNS[source])


def load_students(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load and clean roster CSV files, keeping each student's first record; see ``load``."""
    return load(spark, STUDENTS, path, settings)


def load_grades(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load and clean grades from JSON files; see ``load``."""
    return load(spark, GRADES, path, settings)


def load_enrollments(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load and clean enrollments from XML or plain-text files; see ``load``."""
    return load(spark, ENROLLMENTS, path, settings)


def load(
    spark: SparkSession, source: str, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read ``source`` once from a folder, file or glob, clean it and materialize it in scratch storage.

    Invalid files are skipped with a warning. They raise ``RejectedFilesError`` instead in strict mode
    or if no file is valid.
    """
    expanded = expand_files(source, read_unpacked_files(spark, path))
    cleaned = materialize(clean_expanded_records(source, expanded, settings))
    if rejection_message := verdicts.describe_rejected_files(
        verdicts.select_file_rows(cleaned)
    ):
        if settings.strict or cleaned.where(verdicts.is_usable()).isEmpty():
            raise verdicts.RejectedFilesError(rejection_message)
        logger.warning(rejection_message)
    records = select_clean_records(source, cleaned)
    return (
        records
        if source == ENROLLMENTS
        else flatten_extras(records, get_extra_column_names(cleaned))
    )
