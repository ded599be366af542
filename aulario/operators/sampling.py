"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulario.operators.joins import lookup_join
from aulario.operators.percentiles import histogram, percentile_rank_in_bin


def stratified_sample(
    df: DataFrame, strata: Sequence[str], percent: int, *, row_id: str, seed: int = 0
) -> DataFrame:
    """Sample ``percent`` of each stratum, rounded up, adding the stratum size as ``stratum_rows``.

    Selects the rows with the lowest hashes of the unique ``row_id``, so the sample doesn't depend on
    the input layout. To avoid sorting whole strata, hashes are counted in buckets that halve in width
    towards the expected cutoff. All buckets below the actual cutoff are included, and only the one
    containing it is ranked. That bucket's size is about the square root of the sample size.
    """
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    row_hash = F.xxhash64(row_id, F.lit(seed))
    offset = row_hash / 2.0**64 + (0.5 - percent / 100)
    bucket = F.signum(offset) * F.ceil(F.log2(F.abs(offset) * 2.0**64 + 1))
    bucketed = df.withColumn("_band", bucket.cast("int"))
    cutoffs = (
        histogram(bucketed, strata, "_band")
        .select(
            *strata,
            F.col("total").alias("stratum_rows"),
            F.col("_band").alias("_last_band"),
            percentile_rank_in_bin(percent).alias("_last_rank"),
        )
        .dropna(subset=["_last_rank"])
    )
    # Each row below the cutoff bucket gets its own window partition, so it ranks first and is always sampled.
    singleton_key = F.when(F.col("_band") < F.col("_last_band"), F.col(row_id))
    rank = F.row_number().over(
        Window.partitionBy(*strata, singleton_key).orderBy(row_hash, row_id)
    )
    return (
        lookup_join(bucketed, cutoffs, strata, split_by=row_id)
        .where(F.col("_band") <= F.col("_last_band"))
        .withColumn("_rank", rank)
        .where(F.col("_rank") <= F.col("_last_rank"))
        .select(*df.columns, "stratum_rows")
    )
