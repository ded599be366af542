"""Archival of long-inactive students' records from the published tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario import schemas
from aulario.functions.text import normalize_key
from aulario.operators.columns import union_all
from aulario.operators.joins import KeyFilter
from aulario.plans import publish
from aulario.plans.refresh import Target
from aulario.records.documents import stored_documents
from aulario.session import run_in_parallel
from aulario.sinks import exports
from aulario.sinks.catalog import TableVersion
from aulario.sinks.tables import StoredTable
from aulario.sources.landed import received_before
from aulario.storage import materialize


def find_inactive_ids(sources: Iterable[DataFrame], since: str) -> DataFrame:
    """Return the non-empty student ids with no row received in any source since a UTC date or time."""
    arrivals = union_all(
        df.select(normalize_key(F.col("id_alumno")).alias("id_alumno"), "recibido")
        for df in sources
    )
    latest = arrivals.groupBy("id_alumno").agg(F.max("recibido").alias("recibido"))
    return latest.where(received_before(since) & (F.col("id_alumno") != "")).select(
        "id_alumno"
    )


def get_archive_table(target: Target, table_name: str) -> StoredTable:
    """Return the archive table for a published table."""
    return StoredTable(target.folder / "archive" / table_name)


def count_rows_by_id(target: Target) -> DataFrame:
    """Count ``live_rows`` and ``archived_rows`` per student id in each published table and its archive."""
    all_rows = union_all(
        df.select(
            F.lit(name).alias("object_name"), "id_alumno", F.lit(is_live).alias("live")
        )
        for name in publish.TABLES
        for df, is_live in (
            (target.database.read(name), True),
            (get_archive_table(target, name).read(), False),
        )
    )
    return all_rows.groupBy("object_name", "id_alumno").agg(
        F.count_if("live").alias("live_rows"),
        F.count_if(~F.col("live")).alias("archived_rows"),
    )


def archive_students(target: Target, ids: DataFrame) -> DataFrame:
    """Move all published rows for the distinct ``ids`` to the archive unchanged, and export the remaining rows.

    Rows are archived before they are removed, in a batch identified by the table version and a hash of the ids.
    An interrupted call therefore loses no data, and retries are idempotent. Tables that contain none of the
    ids aren't rewritten.

    Returns ``count_rows_by_id`` after the move. These counts also size the document export and identify its hot keys.
    """
    database = target.database
    archive_ids = materialize(ids.select("id_alumno"))
    (ids_digest,) = archive_ids.agg(
        F.hex(F.zeroifnull(F.bit_xor(F.xxhash64("id_alumno"))))
    ).first()
    id_filter = KeyFilter(archive_ids)
    pass_mark = publish.published_pass_mark(database)

    def archive_rows(name: str, version: str) -> TableVersion:
        live = database.version(name, version)
        to_archive, to_retain = id_filter.split(live.rows)
        get_archive_table(target, name).append(
            to_archive, batch=f"{version.partition('.')[0]}-{ids_digest}"
        )
        return (
            live if to_archive.isEmpty() else database.write_clustered(name, to_retain)
        )

    published = publish.published_versions(database).items()
    tables = run_in_parallel(
        target.spark,
        *(partial(archive_rows, name, version) for name, version in published),
    )
    publish.publish(database, tables, pass_mark)
    counts = materialize(count_rows_by_id(target))
    grade_counts = counts.where(
        F.col("object_name") == schemas.GRADES
    ).withColumnRenamed("live_rows", "count")
    documents = stored_documents(
        *map(database.read, schemas.SOURCES), pass_mark, grade_counts
    )
    run_in_parallel(
        target.spark,
        partial(
            exports.export_csv, database.read(schemas.FINAL_DATASET), target.csv_export
        ),
        partial(exports.export_documents, documents, target.document_export),
    )
    return counts
