"""Temporal joins that avoid a Cartesian product within each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.operators.columns import union_all
from aulario.operators.timeline import Timeline
from aulario.storage import materialize

_MAX_MATCHES_PER_ROW = 10_000


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    left_id: str,
    right_id: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the right row with the same keys that was in effect as of ``time_col``.

    The match is the latest row at or before that time, with ties going to the largest ``right_id``. With
    ``forward`` it is the earliest at or after it, with ties going to the smallest. The right columns are
    null if there is no match or the left time is null. Both ids must be unique and of the same type.

    Both sides are unioned into one timeline per key, and the right values are forward- or back-filled.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    # At equal times, right rows must come before left rows in the direction of the scan.
    right_sort_key = 1 if forward else -1
    merged = union_all(
        [
            left.withColumns({"_side": F.lit(0), "_id": F.col(left_id)}),
            right.where(F.col(time_col).isNotNull()).select(
                *keys,
                time_col,
                F.lit(right_sort_key).alias("_side"),
                F.col(right_id).alias("_id"),
                F.struct(*value_cols).alias("_right"),
            ),
        ]
    )
    timeline = Timeline.of(merged, keys, [time_col, "_side", "_id"])
    matched = (timeline.reversed() if forward else timeline).last_known(
        "_match", F.col("_right")
    )
    return (
        matched.rows()
        .where(F.col("_side") == 0)
        .withColumn("_match", F.when(F.col(time_col).isNotNull(), F.col("_match")))
        .select(*left.columns, "_match.*")
    )


def find_overlapping_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *,
    row_id: str,
) -> DataFrame:
    """Return all pairs of overlapping intervals per key, as the structs ``first`` and ``second``.

    Every interval must end after it starts, and sharing only a boundary isn't an overlap. ``first`` is
    the interval that starts earlier, with ties going to the smaller ``row_id``.

    With intervals numbered by start time, each one overlaps exactly the subsequent numbers up to the
    last that starts before it ends. The work therefore scales with the number of pairs, regardless of
    interval length.
    """
    interval = F.struct(row_id, start_col, end_col).alias("_interval")
    endpoints = F.inline(
        F.array(
            F.struct(F.col(start_col).alias("_time"), F.lit(1).alias("_starts")),
            F.struct(F.col(end_col).alias("_time"), F.lit(0).alias("_starts")),
        )
    )
    events = intervals.select(*keys, row_id, interval, endpoints)
    numbered = materialize(
        Timeline.of(events, keys, ["_time", "_starts", row_id])
        .running_total("_started", F.col("_starts"))
        .rows()
        .groupBy(*keys, "_interval")
        .agg(F.min("_started").alias("_number"), F.max("_started").alias("_last"))
    )
    number = F.col("_number")
    last_match = F.col("_last")
    chunk_start = F.col("_chunk")
    num_partitions = int(
        intervals.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left = (
        numbered.where(last_match > number)
        # Explode large match ranges in chunks to spread them across tasks. Set the partition count
        # explicitly, or Spark would coalesce the partitions because their input is so small.
        .withColumn(
            "_chunk",
            F.explode(F.sequence(number + 1, last_match, F.lit(_MAX_MATCHES_PER_ROW))),
        )
        .repartition(num_partitions, "_interval", "_chunk")
        .select(
            *keys,
            F.col("_interval").alias("first"),
            F.explode(
                F.sequence(
                    chunk_start,
                    F.least(chunk_start + _MAX_MATCHES_PER_ROW - 1, last_match),
                )
            ).alias("_number"),
        )
    )
    right = numbered.select(*keys, "_number", F.col("_interval").alias("second"))
    return left.join(right, [*keys, "_number"]).drop("_number")
