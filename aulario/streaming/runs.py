"""Streaming jobs that track runs and exports from installation logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aulario.functions.times import parse_time, seconds_between
from aulario.operators.columns import filter_without_pushdown
from aulario.operators.joins import lookup_join
from aulario.operators.keyed import dedup_keep_first
from aulario.operators.temporal import as_of_join
from aulario.schemas import OK
from aulario.sources import log_lines
from aulario.storage import Folder
from aulario.streaming.job import StreamingJob, for_each_batch

# An export matches a run if it is logged at most this many seconds after the run succeeds.
EXPORT_WAIT_SECONDS = 600


class LiveMonitor(StreamingJob):
    """Keeps the latest event per run by ``linea_id``, regardless of arrival order."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._runs = self._table("runs", "run_id")
        self.unreadable = self._table("unreadable")

    def read(self) -> DataFrame:
        return self._runs.read()

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(log_lines.parse_lines(stream_df), self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.unreadable.append(log_lines.only_unreadable(batch_df), batch_id)
            self._runs.merge(
                log_lines.run_events(batch_df), _latest_event_per_run, batch_id
            )
        finally:
            batch_df.unpersist()


def _latest_event_per_run(events: DataFrame) -> DataFrame:
    return dedup_keep_first(events, ["run_id"], F.desc("linea_id"))


class ExportMatcher(StreamingJob):
    """Matches each successful run to its installation's next export within ``EXPORT_WAIT_SECONDS``.

    Events may arrive out of order and days late, so all are retained and each batch recomputes matches
    for runs within the wait interval of its events. A run is stored as unmatched until its export
    arrives, so runs without an export appear in the output no matter when the stream stops.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._events = self._table("events", sorted_by="day")
        self._matches = self._table("matches", "linea_id")

    def read(self) -> DataFrame:
        return self._matches.read()

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        succeeded = log_lines.text_of("status") == OK
        lines_df = log_lines.parse_lines(stream_df).withColumn(
            "ts", log_lines.text_of("ts")
        )
        events_df = lines_df.select(
            "linea_id",
            "log_path",
            F.coalesce(parse_time(F.col("ts")), "recibido").alias("moment"),
            F.when(succeeded, log_lines.run_id()).alias("run_id"),
            (log_lines.text_of("event") == log_lines.EXPORT_EVENT).alias("is_export"),
        )
        relevant_df = filter_without_pushdown(
            events_df, F.col("run_id").isNotNull() | F.col("is_export")
        )
        bucketed_df = relevant_df.withColumn(
            "slot", _time_bucket(F.col("moment"))
        ).withColumn("day", _bucket_day(F.col("slot")))
        return for_each_batch(bucketed_df, self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = self._events.append(batch_df, batch_id)
        # A new event affects runs in its time bucket or the previous one. Their exports may be one bucket later.
        buckets_df = (
            new_events_df.withColumn("offset", F.explode(F.lit([-1, 0, 1])))
            .groupBy("log_path", (F.col("slot") + F.col("offset")).alias("slot"))
            .agg((F.min("offset") < 1).alias("affected"))
        )
        events_df = self._events.read().where(
            self._events.near(
                buckets_df.select(_bucket_day(F.col("slot")).alias("day"))
            )
        )
        candidates_df = lookup_join(
            events_df, buckets_df, ["log_path", "slot"], split_by="linea_id"
        )
        affected_runs_df = candidates_df.where(
            F.col("affected") & F.col("run_id").isNotNull()
        )
        self._matches.upsert(
            match_exports(affected_runs_df, candidates_df.where("is_export")), batch_id
        )


def _time_bucket(timestamp: Column) -> Column:
    """Bucket a timestamp by ``EXPORT_WAIT_SECONDS``, so a run's export is in the same bucket or the next."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.floor(seconds_between(epoch, timestamp) / EXPORT_WAIT_SECONDS)


def _bucket_day(bucket: Column) -> Column:
    """Return a bucket's epoch day. Stored events are sorted by day, so a batch reads only the days it needs."""
    return F.floor(bucket * EXPORT_WAIT_SECONDS / (24 * 60 * 60))


def match_exports(runs_df: DataFrame, exports_df: DataFrame) -> DataFrame:
    """Join each run event to the next export in the same log within ``EXPORT_WAIT_SECONDS``, if any."""
    candidates_df = exports_df.select(
        "log_path",
        "moment",
        F.col("moment").alias("exported"),
        F.col("linea_id").alias("export_linea_id"),
    )
    joined_df = as_of_join(
        runs_df.select("linea_id", "run_id", "log_path", "moment"),
        candidates_df,
        ["log_path"],
        "moment",
        left_id="linea_id",
        right_id="export_linea_id",
        forward=True,
    )
    wait_seconds = seconds_between(F.col("moment"), F.col("exported"))
    within_tolerance = wait_seconds <= EXPORT_WAIT_SECONDS
    return joined_df.select(
        "linea_id",
        "run_id",
        "log_path",
        F.when(within_tolerance, F.col("export_linea_id")).alias("export_linea_id"),
        F.when(within_tolerance, wait_seconds).alias("wait_s"),
    )
