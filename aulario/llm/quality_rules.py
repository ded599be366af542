"""Quality rules: two fixed thresholds, then monotonic gradient-boosted trees over document statistics."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.llm.boosting import BoostingParams, Forest, fit_forest
from aulario.llm.frames import AliasedFrame, chunked_udf
from aulario.llm.text_statistics import (
    COUNT_COLUMNS,
    DEFAULT_TRAINING_ROWS,
    FEATURES,
    STATISTICS_SCHEMA,
    to_feature_matrix,
    measure,
    collect_training_sample,
)

# Increasing these features can never raise a document's score, even with noisy labels.
DEFAULT_MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "stutter_share": -1,
    "upper_word_share": -1,
    "letterless_word_share": -1,
    "exclamation_share": -1,
}


def fit_quality_forest(
    documents: DataFrame,
    labels: DataFrame,
    *,
    monotone: Mapping[str, int] = DEFAULT_MONOTONE_CONSTRAINTS,
    boosting: BoostingParams = BoostingParams(),
    max_training_rows: int = DEFAULT_TRAINING_ROWS,
) -> Forest:
    """Fit boosted trees to ``labels.quality`` on a sample of at most ``max_training_rows`` documents.

    ``monotone`` maps features to monotonic constraints, 1 or -1. Without labels, every probability is 0.5.
    """
    if not set(monotone) <= set(FEATURES) or not set(monotone.values()) <= {-1, 0, 1}:
        raise ValueError(f"monotone must map some of {FEATURES} to -1, 0 or 1")
    features, quality = collect_training_sample(documents, labels, max_training_rows)
    return fit_forest(
        features, quality, boosting, [monotone.get(name, 0) for name in FEATURES]
    )


def apply_quality_rules(
    documents: DataFrame,
    forest: Forest,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add each text's ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the forest's ``probability``.

    A text fails the base rules if it has fewer than ``min_words`` words, or over ``max_repeat_percent`` of them
    are in repeated trigrams. Otherwise it is kept if its probability is at least ``min_probability``.

    Each row is scored independently on its full text, with no shuffle, so duplicate rows get the same result
    and empty input gives empty output. A null or empty text has counts of 0 and fails. The new columns
    overwrite existing columns of the same name; other columns pass through, including nulls.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        statistics = measure(texts)
        probability = forest.probability(to_feature_matrix(statistics))
        return statistics.append_column(
            "probability", pa.array(probability)
        ).to_struct_array()

    aliased = AliasedFrame(documents)
    metrics_expr = chunked_udf(score_batch, f"{STATISTICS_SCHEMA}, probability double")(
        aliased["text"].cast("string")
    )
    metrics = F.col("found")
    is_repetitive = (
        100 * metrics["n_repeat_words"] > max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < min_words) | is_repetitive
    return aliased.restore(
        aliased.rows.withColumn("found", metrics_expr),
        **{name: metrics[name] for name in COUNT_COLUMNS},
        base_failed=base_failed,
        kept=~base_failed & (metrics["probability"] >= min_probability),
        probability=metrics["probability"],
    )
