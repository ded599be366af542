"""Top-N, deduplication, filtering and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based row number in ``rank_col``.

    For a small ``n``, Spark also applies the limit before the shuffle, so a hot key sends at most
    ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def null_safe_join_conditions(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> list[Column]:
    """Build null-safe equality conditions for joining two aliased tables."""
    return [
        F.col(f"{left_alias}.{key}").eqNullSafe(F.col(f"{right_alias}.{key}"))
        for key in keys
    ]


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter ``df`` with a null-safe ``semi`` or ``anti`` join against ``keys_df``."""
    return df.alias("own").join(
        keys_df.alias("other"), null_safe_join_conditions("own", "other", keys), how
    )


def upsert_by_key(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes``, which must have one row per key, into ``target``, replacing whole rows."""
    return filter_by_keys(target, changes, keys, "anti").unionByName(changes)
