"""Base class and sink helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aulario.settings import DEFAULTS, Settings
from aulario.sinks.tables import StoredTable
from aulario.storage import Folder, scratch_scope

# Streaming state may have one row per student, which is too large for the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


class StreamingJob(ABC):
    """Base class for jobs that store their tables and checkpoint under ``folder``."""

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        self.folder = folder
        self.settings = settings

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query with the given Spark trigger options, resuming from its last checkpoint.

        State is stored in RocksDB unless the session configures a provider. The query copies the session
        config at startup, so the caller's config is restored afterwards.
        """
        writer = self._sink(stream_df).option(
            "checkpointLocation", (self.folder / "progress").path
        )
        conf = stream_df.sparkSession.conf
        with _query_start_lock:
            unset_keys = _ROCKSDB_STATE_STORE_CONF.keys() - conf.getAll.keys()
            try:
                for key in unset_keys:
                    conf.set(key, _ROCKSDB_STATE_STORE_CONF[key])
                return (
                    writer.trigger(**trigger_options) if trigger_options else writer
                ).start()
            finally:
                for key in unset_keys:
                    conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results of all batches processed so far."""

    @abstractmethod
    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer for its sink."""

    def _table(
        self, name: str, *keys: str, sorted_by: str | None = None
    ) -> StoredTable:
        return StoredTable(self.folder / name, keys, sorted_by)


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each batch and its id, then frees its scratch space."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(write_batch)


def upsert_updates(aggregated_df: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Return a writer that upserts the updated rows of a streaming aggregation into ``table`` on each batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark commits the aggregation state only if the replayed batch is fully evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    return for_each_batch(aggregated_df, upsert_batch).outputMode("update")
