"""Exact similarity self-join for texts within an edit distance of two.

Each text is split into five segments. Two edits affect at most two of them, so a similar text contains
the other three unchanged, at only slightly shifted positions. Texts are therefore joined on hashes of
three segments, and only those candidate pairs are compared. This is the partition filter of Li,
Deng, Wang and Feng (Pass-Join, VLDB 2011), with more segments to make it more selective.

If many texts still share three segments, the filter is reapplied to their remaining segments
until no bucket is oversized. No candidate is ever dropped.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.operators.columns import union_all, filter_without_pushdown
from aulario.storage import materialize

MAX_EDITS = 2
MAX_BUCKET_SIZE = 200

_NUM_SEGMENTS = 5

# Spark's levenshtein takes quadratic time even with a threshold, so avoid it for longer texts.
_LONG_TEXT_THRESHOLD = 200


def find_similar_text_pairs(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find pairs of distinct ``text_col`` values that share ``keys`` and are within ``MAX_EDITS`` edits.

    Returns the keys, ``text_a`` (the smaller by code point), ``text_b`` and their edit ``distance``.
    """
    texts = materialize(df.select(F.struct(*keys).alias("_keys"), text_col).distinct())
    shorter, longer = _explode_length_differences(
        texts, text_col, 0
    ), _explode_length_differences(texts, text_col, MAX_EDITS)
    candidate_dfs = []
    while True:
        shorter, longer = _refine_buckets(shorter, shifted=False), _refine_buckets(
            longer, shifted=True
        )
        oversized_buckets = materialize(
            shorter.where(F.length("_rest") > MAX_EDITS)
            .groupBy("_bucket")
            .count()
            .where(F.col("count") > max_bucket_size)
        )
        if oversized_buckets.isEmpty():
            return _filter_by_edit_distance(
                union_all(
                    [*candidate_dfs, _find_candidate_pairs(shorter, longer)]
                ).distinct()
            )
        candidate_dfs.append(
            _find_candidate_pairs(
                shorter.join(oversized_buckets, "_bucket", "anti"), longer
            )
        )
        shorter, longer = (
            materialize(side.join(oversized_buckets, "_bucket", "semi").distinct())
            for side in (shorter, longer)
        )


def _explode_length_differences(
    texts: DataFrame, text_col: str, max_length_diff: int
) -> DataFrame:
    """Emit one row per text and ``_growth``, the number of characters it may have more than a match."""
    match_length = F.length(text_col) - F.col("_growth")
    return (
        texts.withColumn("_growth", F.explode(F.lit(list(range(max_length_diff + 1)))))
        .where(match_length >= 0)
        .select(
            F.xxhash64("_keys", match_length).alias("_bucket"),
            "_keys",
            F.col(text_col).alias("_text"),
            F.col(text_col).alias("_rest"),
            "_growth",
        )
    )


def _edit_positions_sql(length_diff: int, shifted: bool) -> str:
    """Build a SQL array of all pairs of edited segments, with each shift the first edit can cause."""
    shifts = [
        shift
        for shift in range(-MAX_EDITS, MAX_EDITS + 1)
        if abs(shift) + abs(length_diff - shift) <= MAX_EDITS
    ]
    edit_positions = (
        f"struct({first} AS _first, {second} AS _second, {shift} AS _shift)"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for shift in (shifts if shifted and second > first + 1 else [0])
    )
    return f"array({', '.join(edit_positions)})"


def _refine_buckets(df: DataFrame, shifted: bool) -> DataFrame:
    """Hash the unedited segments of ``_rest`` into ``_bucket``, leaving the edited ones in ``_rest``."""
    remainder, length_diff, first, second, shift = map(
        F.col, ("_rest", "_growth", "_first", "_second", "_shift")
    )

    def get_segment_start(segment: Column) -> Column:
        return (
            (F.length(remainder) - length_diff) * segment.cast("bigint") / _NUM_SEGMENTS
        ).cast("int")

    edits_by_length_diff = F.array(
        *(F.expr(_edit_positions_sql(diff, shifted)) for diff in range(MAX_EDITS + 1))
    )
    boundaries = [
        F.lit(0),
        get_segment_start(first),
        get_segment_start(first + 1) + shift,
        get_segment_start(second) + shift,
        get_segment_start(second + 1) + length_diff,
        F.length(remainder),
    ]
    substrings = [
        F.substr(remainder, start + 1, end - start)
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return df.select("*", F.inline(edits_by_length_diff[length_diff])).select(
        F.xxhash64("_bucket", first, second, *substrings[0::2]).alias("_bucket"),
        "_keys",
        "_text",
        F.concat(*substrings[1::2]).alias("_rest"),
        "_growth",
    )


def _find_candidate_pairs(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    """Find text pairs that share a bucket, excluding short pairs more than ``MAX_EDITS`` apart."""
    left = shorter.select("_bucket", "_keys", F.col("_text").alias("one"))
    right = longer.select("_bucket", "_keys", F.col("_text").alias("other"))
    is_candidate = F.when(_both_texts_long(), True).otherwise(
        F.levenshtein("one", "other", MAX_EDITS) > 0
    )
    # Use a sort-merge join: the planner can't see the fan-out from signature generation and might broadcast.
    return (
        left.hint("merge")
        .join(right, ["_bucket", "_keys"])
        .where((F.col("one") != F.col("other")) & is_candidate)
        .select(
            "_keys",
            F.least("one", "other").alias("text_a"),
            F.greatest("one", "other").alias("text_b"),
        )
    )


def _filter_by_edit_distance(candidates: DataFrame) -> DataFrame:
    """Keep the pairs from ``_find_candidate_pairs`` within ``MAX_EDITS``, adding their edit distance."""
    pairs = candidates.withColumns({"one": F.col("text_a"), "other": F.col("text_b")})
    for is_prefix in (True, False):
        pairs = _strip_common_affix(pairs, is_prefix)
    with_distance = pairs.select(
        "_keys.*", "text_a", "text_b", _bounded_edit_distance().alias("distance")
    )
    return filter_without_pushdown(with_distance, F.col("distance") > 0)


def _both_texts_long() -> Column:
    return F.least(F.length("one"), F.length("other")) > _LONG_TEXT_THRESHOLD


def _strip_common_affix(pairs: DataFrame, is_prefix: bool) -> DataFrame:
    """Strip the common prefix or suffix of long texts ``one`` and ``other``, found by binary search."""
    take_affix, take_remainder = (F.left, F.right) if is_prefix else (F.right, F.left)

    def extend_affix(length: Column, step: Column) -> Column:
        next_length = length + step
        return F.when(
            take_affix("one", next_length) == take_affix("other", next_length),
            next_length,
        ).otherwise(length)

    steps = F.lit([2**power for power in range(30, -1, -1)])
    affix_length = F.when(
        _both_texts_long(), F.aggregate(steps, F.lit(0), extend_affix)
    ).otherwise(0)
    stripped = {
        name: take_remainder(name, F.length(name) - F.col("_shared"))
        for name in ("one", "other")
    }
    return pairs.withColumn("_shared", affix_length).withColumns(stripped)


def _bounded_edit_distance() -> Column:
    """Return the edit distance between ``one`` and ``other``, or -1 if it exceeds two.

    Texts still long after affix stripping differ at both ends, so each end needs an edit and the rest must match.
    """

    def get_trimmed_variants(name: str) -> Column:
        trims = product((0, 1), repeat=2)
        return F.array(
            *(
                F.substring(name, 1 + head, F.length(name) - head - tail)
                for head, tail in trims
            )
        )

    return (
        F.when(~_both_texts_long(), F.levenshtein("one", "other", MAX_EDITS))
        .when(
            F.arrays_overlap(
                get_trimmed_variants("one"), get_trimmed_variants("other")
            ),
            MAX_EDITS,
        )
        .otherwise(-1)
    )
