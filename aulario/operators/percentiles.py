"""Exact percentiles for groups of any size, without a full sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.operators.joins import lookup_join

# Buckets are log-scaled, with a width of about 0.1% of their values.
_BUCKETS_PER_LOG_UNIT = 1024


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key and value with its ``count``, the count ``below`` it, and the key's ``total``.

    Use only for low-cardinality values, such as scores, since a single task processes all of a key's bins.
    """
    key_window = Window.partitionBy(*keys)
    count = F.col("count")
    return (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("below", F.sum(count).over(key_window.orderBy(value_col)) - count)
        .withColumn("total", F.sum(count).over(key_window))
    )


def percentile_rank_in_bin(percent: int) -> Column:
    """Return the rank of the row at percentile ``percent`` within its ``histogram`` bin.

    The rank is 1-based, and is null for all other bins.
    """
    rank = F.expr(f"(total * {percent:d} + 99) div 100") - F.col("below")
    return F.when(rank.between(1, F.col("count")), rank)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *,
    row_id: str,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` for each key.

    ``percentiles`` maps output columns to integer percentages. Null values are ignored; null keys are kept.

    The first pass counts values in narrow buckets to find each percentile's bucket and its rank
    within it. The second pass sorts only the distinct values in those buckets.
    """
    value = F.col(value_col)
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucket_keys = ["_key", "_bucket"]
    bucketed = df.where(value.isNotNull()).select(
        F.struct(*keys).alias("_key"), bucket.alias("_bucket"), value_col, row_id
    )
    target_buckets = (
        histogram(bucketed, ["_key"], "_bucket")
        .select(
            *bucket_keys,
            *(
                percentile_rank_in_bin(percent).alias(name)
                for name, percent in percentiles.items()
            ),
        )
        .dropna(how="all", subset=list(percentiles))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    return (
        lookup_join(bucketed, target_buckets, bucket_keys, split_by=row_id)
        .groupBy(*bucket_keys, *percentiles, value_col)
        .count()
        .withColumn("_reached", cumulative_count)
        .groupBy("_key")
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= F.col(name), value)).alias(name)
                for name in percentiles
            )
        )
        .select("_key.*", *percentiles)
    )
