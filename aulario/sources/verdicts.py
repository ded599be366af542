"""Validation and record expansion shared by the three file readers.

Each reader takes a table with one whole file per row: ``archivo_id`` (its position in source order),
``ruta``, ``contenido`` and ``recibido``. Spark's built-in CSV, JSON and XML sources assume one schema
per directory and validate individual records, whereas each school's file has its own schema and
is accepted or rejected as a whole.

Each reader has two steps, neither of which shuffles:

* ``parse`` keeps one row per file and replaces the content with a ``verdict``, a ``reason`` if the
  file is rejected, the parsed ``records``, and their ``record_count``;
* ``expand`` emits one row per record, numbered by ``record_no``, plus a file-level row with a null
  ``record_no``, so a single pass produces both the records to load and the per-file report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"
RECOVERED = "recovered"
EMPTY = "empty"
MALFORMED = "malformed"
MISSING_COLUMN = "missing_column"
UNREADABLE = "unreadable"

FILE_COLUMNS = ("archivo_id", "ruta", "verdict", "reason", "record_count")


class RejectedFilesError(ValueError):
    """Raised when source files are rejected and the load must not continue without them."""


def is_usable() -> Column:
    """Return a predicate for files whose verdict allows their records to be loaded."""
    return F.col("verdict").isin(OK, RECOVERED)


def invalid_encoding_rule() -> tuple[Column, str, str]:
    """Return the rule that rejects non-UTF-8 files, whose names and ids would be silently corrupted."""
    return (
        ~F.is_valid_utf8(F.col("contenido").cast("string")),
        MALFORMED,
        "the text isn't valid UTF-8",
    )


def validate_files(
    files_df: DataFrame,
    records: Column,
    *rules: tuple[Column, str, Column | str],
    accepted: Column | str = OK,
) -> DataFrame:
    """Validate files at the end of ``parse``, rejecting on the first matching (condition, verdict, reason) rule."""
    is_empty = F.octet_length("contenido") == 0
    verdict = F.when(is_empty, EMPTY)
    reason = F.when(is_empty, "the file has no content")
    for condition, rule_verdict, rule_reason in rules:
        verdict = verdict.when(condition, rule_verdict)
        reason = reason.when(condition, rule_reason)
    return (
        files_df.withColumns({"verdict": verdict.otherwise(accepted), "reason": reason})
        .withColumn("records", F.when(is_usable(), records).otherwise(F.array()))
        .withColumn("record_count", F.size("records").cast("bigint"))
        .drop("contenido")
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode ``records`` into ``record_no`` and ``record`` for ``expand``, adding a file-level row."""
    padded_records = F.concat(F.array(F.lit(None)), F.col("records"))
    return (
        parsed_df.select("*", F.posexplode(padded_records).alias("record_no", "record"))
        .withColumn("record_no", F.nullif("record_no", F.lit(0)).cast("bigint"))
        .drop("records")
    )


def select_record_rows(expanded_df: DataFrame) -> DataFrame:
    """Return the record rows, adding ``fila`` as a sort key for source order across files."""
    records_df = expanded_df.where(F.col("record_no").isNotNull())
    return records_df.withColumn("fila", F.struct("archivo_id", "record_no"))


def select_file_rows(expanded_df: DataFrame) -> DataFrame:
    """Return one row per file with its verdict."""
    return expanded_df.where(F.col("record_no").isNull()).select(*FILE_COLUMNS)


def describe_rejected_files(files_df: DataFrame) -> str | None:
    """Return a message with the rejected file count and first path and reason, or ``None`` if all are usable."""
    first_rejected = F.min(F.struct("archivo_id", "ruta", "reason"))
    rejected_count, file = (
        files_df.where(~is_usable()).agg(F.count("*"), first_rejected).first()
    )
    if not rejected_count:
        return None
    file_label = (
        file.ruta
        if file.archivo_id == file.ruta
        else f"{file.ruta} (file {file.archivo_id})"
    )
    return f"{rejected_count} source file(s) rejected; the first is {file_label}: {file.reason}"
