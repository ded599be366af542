"""Data quality checks on delivered files. Each function takes DataFrames keyed by source name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.operators.columns import union_all
from aulario.operators.joins import lookup_join
from aulario.schemas import GRADE_FIELDS, GRADES, ROSTER_FIELDS, STUDENTS
from aulario.sources import verdicts
from aulario.storage import materialize

EXPECTED_COLUMNS = {STUDENTS: ROSTER_FIELDS, GRADES: GRADE_FIELDS}


def get_file_verdicts(files_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return each parsed file's validation verdict, rejection reason (if any) and record count."""
    return union_all(
        files.select(F.lit(source).alias("source"), *verdicts.FILE_COLUMNS)
        for source, files in files_by_source.items()
    ).withColumnRenamed("record_count", "records")


def find_resent_files(files_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Find non-empty files that duplicate an earlier file's content, along with the original's id.

    File contents are read once and compared by SHA-256 digest, so they are never shuffled.
    """
    content_keys = ["source", "size_bytes", "digest"]
    fingerprints = materialize(
        union_all(
            files.select(
                F.lit(source).alias("source"),
                F.octet_length("contenido").cast("bigint").alias("size_bytes"),
                F.unhex(F.sha2(F.col("contenido").cast("binary"), 256)).alias("digest"),
                "archivo_id",
                "ruta",
            )
            for source, files in files_by_source.items()
        ).where(F.col("size_bytes") > 0)
    )
    originals = (
        fingerprints.groupBy(*content_keys)
        .agg(
            F.min(F.struct("archivo_id", "ruta")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    return (
        lookup_join(fingerprints, originals, content_keys, split_by="archivo_id")
        .where(F.col("archivo_id") != F.col("original.archivo_id"))
        .select(
            "source",
            "archivo_id",
            F.col("original.archivo_id").alias("original_id"),
            (F.col("ruta") == F.col("original.ruta")).alias("same_path"),
            "size_bytes",
        )
    )


def summarize_column_drift(files_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize schema drift: how often and when each column appears in readable roster and grade files."""
    is_readable = F.col("verdict").isin(verdicts.OK, verdicts.MISSING_COLUMN)
    column_names = F.explode(F.when(is_readable, F.array_distinct("columns"))).alias(
        "column_name"
    )
    occurrences = union_all(
        files.select(
            F.lit(source).alias("source"), column_names, "recibido"
        ).withColumn("expected", F.col("column_name").isin(*EXPECTED_COLUMNS[source]))
        for source, files in files_by_source.items()
    )
    return occurrences.groupBy("source", "column_name").agg(
        F.count("*").alias("files"),
        F.min("recibido").alias("first_seen"),
        F.max("recibido").alias("last_seen"),
        F.bool_or("expected").alias("expected"),
    )
