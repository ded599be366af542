"""Incremental sync of a document collection using hash-based change detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.sinks.exports import export_documents
from aulario.sinks.tables import StoredTable
from aulario.storage import Folder, materialize


class DocumentCollection:
    """Stored documents keyed by ``_id``.

    Each document is stored with a SHA-256 digest of its JSON, so change detection reads and shuffles
    only two narrow columns of the collection instead of the full documents.
    """

    def __init__(self, folder: Folder):
        self._table = StoredTable(folder, ["_id"])

    def read(self) -> DataFrame:
        return self._table.read().drop("digest")

    def load(self, documents: DataFrame) -> None:
        """Overwrite the collection."""
        self._table.replace(_with_digest(documents))

    def sync(self, documents: DataFrame, export_folder: Folder) -> DataFrame:
        """Export the new and changed ``documents`` as JSON, then upsert them.

        Returns their ``_id`` and ``action``. The export runs first, so retrying an interrupted sync
        detects the same changes again.
        """
        stored_digests = self._table.read().select(
            "_id", F.col("digest").alias("stored_digest")
        )
        action = F.when(F.col("stored_digest").isNull(), "inserted").otherwise(
            "replaced"
        )
        changes = materialize(
            _with_digest(documents)
            .join(stored_digests, "_id", "left")
            .where(~F.col("digest").eqNullSafe(F.col("stored_digest")))
            .select(*documents.columns, "digest", action.alias("action"))
        )
        export_documents(changes.select(*documents.columns), export_folder)
        self._table.upsert(changes.drop("action"))
        return changes.select("_id", "action")


def _with_digest(documents: DataFrame) -> DataFrame:
    document_json = F.to_json(
        F.struct(*documents.columns), {"ignoreNullFields": "false"}
    )
    return documents.withColumn("digest", F.unhex(F.sha2(document_json, 256)))
