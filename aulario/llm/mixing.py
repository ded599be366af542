"""Mix sources to target weights, filling each source's budget with a subset sum of whole documents."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulario.llm.frames import AliasedFrame
from aulario.llm.words import word_count
from aulario.operators.timeline import Timeline
from aulario.storage import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Documents with the same source and length are hashed into this many slices, each ranked independently.
NUM_SLICES = 4096

# Using the same join key type on both sides avoids an extra shuffle for the ranking after the join.
_CELL_SCHEMA = "struct<source: struct<name: string>, size: long, slice: long>"


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    knapsack_words: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in a mix of ``budget_share`` times the total word count.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence cycled over the
    sources in code point order, nulls last. Each target is capped at ``max_epochs`` times its source's size,
    and the excess is redistributed to the other sources by weight.

    Each source first contributes as many full epochs as fit. The remainder is stratified by exact document
    length: each length is sampled proportionally until about ``knapsack_words`` remain, and a bounded knapsack
    fills those as closely as whole documents allow. A seeded hash selects the documents of each length.

    Adds ``size`` (words), ``source_size``, ``target`` and ``copies``, replacing any columns of the same name.
    Returns one row per input row, so empty input produces no rows. A null source is a separate source, a null
    or empty text has size 0 and is included once per full epoch, and long texts are never truncated. Ids are
    only used for hashing and may be null. Duplicate rows count as separate documents.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget_share, max_epochs) < 0:
        raise ValueError(
            "weights must be given, and weights, budget_share and max_epochs can't be negative"
        )
    aliased = AliasedFrame(documents)
    text = aliased["text"].cast("string")
    hashed_df = aliased.rows.withColumn(
        "draw", F.xxhash64(F.lit(seed), aliased["doc_id"], text)
    )
    # Wrap the source in a struct to make joins on it null-safe.
    source = F.struct(aliased["source"].cast("string").alias("name")).alias("source")
    cell_key = F.struct(
        source,
        word_count(text).alias("size"),
        F.pmod("draw", F.lit(NUM_SLICES)).alias("slice"),
    )
    keyed_df = hashed_df.withColumn("cell", cell_key.cast(_CELL_SCHEMA))

    cell_counts_df = materialize(
        keyed_df.groupBy("cell").count().select("cell.*", "count")
    )
    length_counts_df = cell_counts_df.groupBy("source", "size").agg(
        F.sum("count").alias("documents")
    )
    targets_df = _compute_source_targets(
        _assign_source_weights(cell_counts_df, weights), budget_share, max_epochs
    )
    quotas_df = _compute_quotas(
        length_counts_df.join(targets_df, "source"), knapsack_words, seed
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("source", "size").orderBy("slice")
    ) - F.col("count")
    cell_quotas_df = cell_counts_df.join(quotas_df, ["source", "size"]).select(
        F.struct("source", "size", "slice").cast(_CELL_SCHEMA).alias("cell"),
        "source_size",
        "target",
        "epochs",
        (F.col("quota") - preceding_count).alias("quota"),
    )
    is_sampled = F.row_number().over(
        Window.partitionBy("cell").orderBy("draw")
    ) <= F.col("quota")
    return aliased.restore(
        keyed_df.join(cell_quotas_df, "cell"),
        size=F.col("cell.size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=F.col("epochs") + is_sampled.cast("long"),
    )


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return each row of ``documents`` unchanged, once per copy assigned by ``plan_mix`` with these options."""
    aliased = AliasedFrame(documents)
    input_df = aliased.rows.withColumns(
        {name: aliased[name] for name in ("doc_id", "text", "source")}
    )
    exploded_copies = F.explode(
        F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    )
    return aliased.restore(
        plan_mix(input_df, weights, **options).withColumn("copy", exploded_copies)
    )


def _assign_source_weights(cell_counts_df: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's ``source_size`` and ``weight``.

    The constant key ``corpus`` lets a ``Timeline`` order the sources at any cardinality, such as one per web host.
    """
    name = F.col("source.name")
    sizes_df = cell_counts_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    sources_df = materialize(
        sizes_df.withColumns({"corpus": F.lit(0), "unnamed": name.isNull()})
    )
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources_df.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    weight_cycle = F.lit([float(weight) for weight in weights])
    ranked = Timeline.of(sources_df, ["corpus"], ["unnamed", "source"]).running_total(
        "rank", F.lit(1)
    )
    return ranked.rows().withColumn(
        "weight", weight_cycle[((F.col("rank") - 1) % len(weights)).cast("int")]
    )


def _compute_source_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Return the ``source_size`` and ``target`` of each source from ``_assign_source_weights``.

    Uses water-filling: sources reach their caps in order of cap per unit of weight. Assuming that all sources
    before a given one are capped yields a candidate rate for the rest, and the true rate is the highest of these.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    total_words, eligible_words = (
        sources_df.agg(F.sum(size), F.sum(F.when(weight > 0, size))).fillna(0).first()
    )
    eligible_df = sources_df.where(weight > 0).withColumn(
        "level", F.try_divide(size, weight)
    )
    suffix_sums = (
        Timeline.of(eligible_df, ["corpus"], ["level", "source"])
        .reversed()
        .running_total("words_left", size)
        .running_total("weight_left", weight)
    )
    remaining_budget = total_words * float(budget_share) - (
        eligible_words - F.col("words_left")
    ) * float(max_epochs)
    (rate,) = (
        suffix_sums.rows()
        .agg(F.zeroifnull(F.max(remaining_budget / F.col("weight_left"))))
        .first()
    )
    return sources_df.select(
        "source", size, F.least(size * float(max_epochs), weight * rate).alias("target")
    )


def _compute_quotas(
    length_counts_df: DataFrame, knapsack_words: int, seed: int
) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of documents that get an extra copy, per source and length."""

    def fit_source_budget(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by([("draw", "ascending"), ("size", "ascending")])
        source_size = histogram["source_size"][0].as_py()
        target = histogram["target"][0].as_py()
        epochs, budget = divmod(round(target), max(source_size, 1))
        quota = fit_budget(
            histogram["size"].to_numpy(),
            histogram["documents"].to_numpy(),
            budget,
            knapsack_words,
        )
        base_table = histogram.select(["source", "size", "source_size", "target"])
        return base_table.append_column(
            "epochs", [np.full(len(quota), epochs)]
        ).append_column("quota", [quota])

    schema = "source struct<name: string>, size long, source_size long, target double, epochs long, quota long"
    hashed_df = length_counts_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), "source", "size")
    )
    return hashed_df.groupBy("source").applyInArrow(fit_source_budget, schema)


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, knapsack_words: int
) -> np.ndarray:
    """Return how many documents of each length to sample so that the total word count is closest to ``budget``.

    ``lengths`` should be in random order. Each gets a proportional share of ``budget - knapsack_words`` and
    carries its rounding error over to the next, so the sample preserves the source's length distribution.
    """
    remaining = max(budget - knapsack_words, 0)
    sample_rate = remaining / max(int(lengths @ counts), 1)
    quotas = np.zeros(len(lengths), np.int64)
    carry = 0.0
    for idx, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        carry += sample_rate * count
        n_docs = min(round(carry), count, remaining // max(length, 1))
        quotas[idx], carry, remaining = (
            n_docs,
            carry - n_docs,
            remaining - n_docs * length,
        )
    for idx in np.flatnonzero((quotas < counts) & (lengths > 0)):
        if lengths[idx] <= remaining:
            quotas[idx], remaining = quotas[idx] + 1, remaining - lengths[idx]
    return quotas + bounded_knapsack(
        lengths, counts - quotas, budget - int(lengths @ quotas)
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select up to ``counts`` of each length so that the sum is closest to ``budget``. Ties go to the lower sum."""
    items = [
        (length_idx, n_docs)
        for length_idx, (length, count) in enumerate(
            zip(lengths.tolist(), counts.tolist())
        )
        if length
        for n_docs in _binary_split(min(count, 2 * budget // length))
    ]
    # Sums above twice the budget can be ignored, since 0 is always closer.
    reachable = np.zeros(2 * budget + 1, bool)
    last_item = np.zeros(2 * budget + 1, np.int32)
    reachable[0] = True
    for item_idx, (length_idx, n_docs) in enumerate(items):
        if reachable[budget]:
            break
        n_words = lengths[length_idx] * n_docs
        new_sums = np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:]) + n_words
        reachable[new_sums], last_item[new_sums] = True, item_idx
    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected_counts = np.zeros(len(lengths), np.int64)
    while total:
        length_idx, n_docs = items[last_item[total]]
        selected_counts[length_idx] += n_docs
        total -= lengths[length_idx] * n_docs
    return selected_counts


def _binary_split(count: int) -> list[int]:
    """Split ``count`` into powers of two plus a remainder, whose subset sums cover 0 through ``count``."""
    powers = [2**exponent for exponent in range((count + 1).bit_length() - 1)]
    return [*powers, count - sum(powers)] if count > sum(powers) else powers
