"""Detection of hot keys, which have too many rows for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS_OPTION = "spark.aulario.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# A key outside the top 100,000 has less than 1/100,000 of the rows, which a single task can handle.
MAX_HOT_KEYS = 100_000
MAX_SALT_BUCKETS = 100_000

FINGERPRINT_COLUMNS = ["_hot_hash", "_hot_check"]


def fingerprint(*cols: Column | str) -> list[Column]:
    """Return two independent hashes, 96 bits in total, that represent a key of any length."""
    return [F.xxhash64(*cols), F.hash(*cols)]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_OPTION, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], *, paired: bool = False
) -> DataFrame:
    """Return each hot key's ``FINGERPRINT_COLUMNS`` and the number of salt buckets (``_parts``) it needs.

    The result is safe to broadcast: at most ``MAX_HOT_KEYS`` rows of three integers. It only affects
    partitioning, so results are still exact for any key it omits.

    ``paired`` lowers the threshold for many-to-many joins, where the work is quadratic in the
    bucket size.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    if paired:
        threshold = min(threshold, 5 * math.isqrt(threshold))
    return _select_top_hot_keys(
        df.select(*fingerprint(*keys))
        .toDF(*FINGERPRINT_COLUMNS)
        .groupBy(*FINGERPRINT_COLUMNS)
        .count(),
        threshold,
    )


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Find hot keys like ``find_hot_keys``, using one precomputed ``count_col`` per key to avoid a rescan."""
    key_counts = counts.select(*fingerprint(*keys), count_col).toDF(
        *FINGERPRINT_COLUMNS, "count"
    )
    return _select_top_hot_keys(key_counts, get_hot_key_threshold(counts.sparkSession))


def _select_top_hot_keys(key_counts: DataFrame, threshold: int) -> DataFrame:
    num_buckets = F.least(F.ceil(F.col("count") / threshold), F.lit(MAX_SALT_BUCKETS))
    return (
        key_counts.where(F.col("count") > threshold)
        .orderBy(F.desc("count"), *FINGERPRINT_COLUMNS)
        .limit(MAX_HOT_KEYS)
        .select(*FINGERPRINT_COLUMNS, num_buckets.alias("_parts"))
    )


def join_hot_keys(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join all or part of a ``find_hot_keys`` result to ``df``, avoiding a shuffle."""
    conditions = [
        key_hash == F.col(name)
        for key_hash, name in zip(fingerprint(*keys), FINGERPRINT_COLUMNS)
    ]
    return df.join(F.broadcast(hot_keys), conditions, how)
