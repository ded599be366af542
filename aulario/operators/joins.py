"""Equi-joins that stay balanced when the join key is skewed.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, and
never on the null-supplying side of an outer join. These operators cover the other cases.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.operators.columns import quoted_col
from aulario.operators.keyed import dedup_keep_first
from aulario.operators.skew import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    find_hot_keys_from_counts,
    find_hot_keys,
    join_hot_keys,
)
from aulario.storage import materialize, create_scratch_folder

BROADCAST_BYTES_OPTION = "spark.aulario.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# A bitmap of this many 64-bit words is safe to broadcast. A million keys set 1.5% of its bits.
_BITMAP_WORDS = 2**20


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    split_left_by: str | None = None,
    split_right_by: str | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread them over many tasks.

    For each side that may be skewed, pass a column that distinguishes rows within a key. Hot key rows
    are salted with its hash, and matching rows on the other side are replicated for every salt. Other
    keys are joined as usual. Salts are deterministic, so a retried task produces the same result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    right = right.where(reduce(and_, (F.col(key).isNotNull() for key in keys)))
    salted_left = left
    salted_right = right.withColumn("_matched", F.lit(True))
    salt_cols = []
    salt_both_sides = bool(split_left_by and split_right_by)
    if split_left_by:
        hot_keys = find_hot_keys(left, keys, paired=salt_both_sides)
        salted_left = _assign_salt(
            salted_left, hot_keys, keys, split_left_by, "_left_part"
        )
        salted_right = _replicate_for_salts(salted_right, hot_keys, keys, "_left_part")
        salt_cols.append("_left_part")
    if split_right_by:
        hot_keys = find_hot_keys(right, keys, paired=salt_both_sides)
        salted_left = _replicate_for_salts(salted_left, hot_keys, keys, "_right_part")
        salted_right = _assign_salt(
            salted_right, hot_keys, keys, split_right_by, "_right_part"
        )
        salt_cols.append("_right_part")
    joined = salted_left.join(salted_right, [*keys, *salt_cols], how)
    if split_right_by and how == "left":
        # A right-side hot key always has a match, so drop replicas that hit an empty salt bucket.
        joined = joined.where(F.col("_matched") | (F.col("_right_part") == 0))
    return joined.drop("_matched", *salt_cols)


def _assign_salt(
    df: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    split_by: str,
    salt_col: str,
) -> DataFrame:
    """Assign each hot key row a hash-based salt starting at 1, and all other rows salt 0."""
    salt = F.coalesce(F.pmod(F.xxhash64(split_by), F.col("_parts")) + 1, F.lit(0))
    return (
        join_hot_keys(df, hot_keys, keys, "left")
        .withColumn(salt_col, salt)
        .drop(*hot_keys.columns)
    )


def _replicate_for_salts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Replicate each row for every salt that ``_assign_salt`` can assign to its key."""
    salts = F.coalesce(F.sequence(F.lit(1), F.col("_parts")), F.array(F.lit(0)))
    return (
        join_hot_keys(df, hot_keys, keys, "left")
        .withColumn(salt_col, F.explode(salts))
        .drop(*hot_keys.columns)
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    split_by: str,
    counted_in: str | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a computed lookup table with one row per key.

    ``lookup`` is written eagerly, uncompressed, to measure its size. If it is small it is broadcast
    and ``df`` isn't shuffled. Otherwise the hot keys of ``df`` are salted by the column ``split_by``,
    as in ``salted_join``. Finding them requires a scan of ``df``, unless ``lookup`` contains every
    hot key with its row count in the column ``counted_in``, which is then dropped.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "lookup") / "rows"
    lookup.write.option("parquet.enable.dictionary", False).parquet(
        folder.path, compression="none"
    )
    stored = spark.read.schema(lookup.schema).parquet(folder.path)
    broadcast_threshold = int(
        spark.conf.get(BROADCAST_BYTES_OPTION, str(DEFAULT_BROADCAST_BYTES))
    )
    right = stored.drop(counted_in) if counted_in else stored
    if folder.size_bytes() <= broadcast_threshold:
        return df.join(F.broadcast(right), list(keys), how)
    hot_keys = materialize(
        find_hot_keys_from_counts(stored, keys, counted_in)
        if counted_in
        else find_hot_keys(df, keys)
    )
    salted_keys = [*keys, "_part"]
    # The replicas are already unique. Deduplicating explicitly lets Spark eliminate the join when it is unused.
    replicated = _replicate_for_salts(right, hot_keys, keys, "_part").dropDuplicates(
        salted_keys
    )
    return (
        _assign_salt(df, hot_keys, keys, split_by, "_part")
        .join(replicated, salted_keys, how)
        .drop("_part")
    )


class KeyFilter:
    """Splits large tables by membership in an arbitrarily large set of distinct keys.

    A broadcast bitmap of key hashes acts as a Bloom filter, excluding most non-matching rows without
    shuffling or materializing them. An exact join removes the false positives.
    """

    def __init__(self, keys_df: DataFrame):
        self._keys = keys_df.columns
        self._listed = keys_df.withColumn("_listed", F.lit(True))
        word_index, bit_mask = self._place(keys_df)
        self._bitmap = materialize(
            keys_df.groupBy(word_index.alias("word")).agg(
                F.bit_or(bit_mask).alias("bits")
            )
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the matched and unmatched rows of ``df``. Adjacent rows with the same key stay adjacent."""
        bitmap = F.broadcast(self._bitmap)
        columns = [quoted_col(name) for name in df.columns]
        word_index, bit_mask = self._place(df)
        is_bit_set = (word_index == bitmap["word"]) & (
            bit_mask.bitwiseAND(bitmap["bits"]) != 0
        )
        candidates, excluded = (
            df.join(bitmap, is_bit_set, how) for how in ("semi", "anti")
        )
        hashed = candidates.withColumn("_row_hash", F.xxhash64(*columns))
        joined = lookup_join(
            hashed, self._listed, self._keys, "left", split_by="_row_hash"
        )
        flagged = materialize(joined.drop("_row_hash"))
        is_match = F.col("_listed").isNotNull()
        return flagged.where(is_match).select(*columns), excluded.union(
            flagged.where(~is_match).select(*columns)
        )

    def _place(self, df: DataFrame) -> tuple[Column, Column]:
        """Return the bitmap word index and bit mask for each row's key."""
        hash64, hash32 = fingerprint(*(df[key].cast("string") for key in self._keys))
        return F.pmod(hash64, _BITMAP_WORDS), F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(hash32, 64)
        )


def drop_hot_orphans(
    children: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Drop ``children`` whose key is hot and has no parent, without shuffling either table.

    Use this before grouping children that will be joined to ``parents``: that join would also
    discard these rows, but only after a single task had collected them all.

    Finding the hot keys requires a scan of ``children``, unless ``counts`` provides a ``count`` per key.
    """
    hot_keys = (
        find_hot_keys(children, keys)
        if counts is None
        else find_hot_keys_from_counts(counts, keys, "count")
    )
    with_parent = join_hot_keys(parents.select(*keys), hot_keys, keys, "inner").select(
        *FINGERPRINT_COLUMNS
    )
    return join_hot_keys(
        children, hot_keys.join(with_parent, FINGERPRINT_COLUMNS, "anti"), keys, "anti"
    )


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    *,
    order: str,
    name: str,
    measures: Sequence[Column] = (),
    partitions: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add an array column ``name`` with the ``fields`` of each parent's children, sorted by ``order``.

    Parents without children get an empty array. ``measures`` are extra aggregates over the children,
    computed in the same pass. Large groups are collected only if they appear in the result.

    If ``partitions`` is set, both tables are repartitioned before aggregation, so that no task has to sort
    a whole input split of a large, densely stored table. ``counts`` is passed to ``drop_hot_orphans``.
    """
    entry = F.struct(F.col(order), F.struct(*fields).alias("child"))
    children = drop_hot_orphans(children, parents, keys, counts)
    if partitions:
        parents, children = (
            df.repartition(partitions, *keys) for df in (parents, children)
        )
    nested = children.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry))["child"].alias(name), *measures
    )
    return parents.join(nested, list(keys), "left").withColumn(
        name, F.coalesce(name, F.array())
    )


def nest_first_child(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    *,
    order: str,
    name: str,
) -> DataFrame:
    """Add an array column ``name`` with the ``fields`` of each parent's first child, empty if it has none."""
    first_child = dedup_keep_first(children, keys, order).select(
        *keys, F.array(F.struct(*fields)).alias(name)
    )
    # The keys are already unique. Deduplicating lets Spark eliminate the join when only parent columns are used.
    first_child = first_child.dropDuplicates(list(keys))
    return parents.join(first_child, list(keys), "left").withColumn(
        name, F.coalesce(name, F.array())
    )
