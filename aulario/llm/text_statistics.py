"""Document-level text statistics and labelled training samples for the quality models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.llm.frames import AliasedFrame, chunked_udf
from aulario.llm.words import Words, factorize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model input features. None of them depends on a language-specific vocabulary.
FEATURES = (
    "log_words",
    "mean_word_chars",
    "words_per_line",
    "symbol_share",
    "dup_line_share",
    "repeat_word_share",
    "stutter_share",
    "distinct_word_share",
    "short_word_share",
    "upper_word_share",
    "title_word_share",
    "letterless_word_share",
    "sentence_end_share",
    "comma_share",
    "exclamation_share",
)

STATISTICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in FEATURES),
    ]
)

DEFAULT_TRAINING_ROWS = 20_000


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``COUNT_COLUMNS`` and ``FEATURES`` of ``text``; see ``measure``."""
    return chunked_udf(
        lambda texts: measure(texts).to_struct_array(), STATISTICS_SCHEMA
    )(text.cast("string"))


def measure(texts: pa.Array) -> pa.RecordBatch:
    """Compute the ``COUNT_COLUMNS`` and ``FEATURES`` of each text. All are 0 if it is null or has no words.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those among ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    in trigrams that occur more than once. ``stutter_share`` is the fraction of words equal to the previous word.
    """
    words = Words.of(texts)
    vocab, n_words = words.vocabulary, words.counts

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.total(vocab_values.to_numpy(zero_copy_only=False)[words.codes])

    def ratio(numerator: np.ndarray, denominator: np.ndarray = n_words) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    starts, stops = words.windows(3)
    trigrams = words.window_codes(starts, stops, per_text=True)
    is_repeated = np.bincount(trigrams)[trigrams] > 1
    n_repeat_words = words.total(words.covered(starts[is_repeated], stops[is_repeated]))
    is_consecutive_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    n_lines, n_dup_lines = _count_lines(texts)
    word_chars = sum_per_text(pc.utf8_length(vocab))
    n_symbols = sum_per_text(pc.count_substring_regex(vocab, "[#*$%&|<>]"))
    return pa.record_batch(
        {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": n_symbols,
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat_words,
            "log_words": np.log1p(n_words),
            "mean_word_chars": ratio(word_chars),
            "words_per_line": ratio(n_words, n_lines),
            "symbol_share": ratio(n_symbols, word_chars),
            "dup_line_share": ratio(n_dup_lines, n_lines),
            "repeat_word_share": ratio(n_repeat_words),
            "stutter_share": ratio(words.total(is_consecutive_repeat)),
            "distinct_word_share": ratio(
                _count_distinct_per_row(words.codes, words.rows, len(texts))
            ),
            "short_word_share": ratio(
                sum_per_text(pc.less_equal(pc.utf8_length(vocab), 3))
            ),
            "upper_word_share": ratio(sum_per_text(pc.utf8_is_upper(vocab))),
            "title_word_share": ratio(sum_per_text(pc.utf8_is_title(vocab))),
            "letterless_word_share": ratio(
                n_words - sum_per_text(pc.match_substring_regex(vocab, r"\pL"))
            ),
            "sentence_end_share": ratio(sum_per_text(pc.ends_with(vocab, "."))),
            "comma_share": ratio(sum_per_text(pc.ends_with(vocab, ","))),
            "exclamation_share": ratio(sum_per_text(pc.ends_with(vocab, "!"))),
        }
    )


def to_feature_matrix(statistics: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return a matrix with one row per text and one column for each of ``FEATURES``."""
    return np.column_stack([statistics[name].to_numpy() for name in FEATURES])


def collect_training_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and ``quality`` of at most ``max_rows`` labelled documents, sampled by ID hash.

    Labels with a null ID or quality are ignored, multiple labels for a document are averaged, and duplicate
    documents count once. The sample and its order don't depend on the partitioning.
    """
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    aliased = AliasedFrame(documents)
    sample = (
        aliased.rows.join(
            F.broadcast(sampled_labels), aliased["doc_id"] == F.col("doc_id")
        )
        .select(
            "doc_id", "quality", text_statistics(aliased["text"]).alias("statistics")
        )
        .select("doc_id", "quality", *(f"statistics.{name}" for name in FEATURES))
        .distinct()
        .orderBy(*sort_keys, *FEATURES)
        .limit(max_rows)
        .toArrow()
    )
    return to_feature_matrix(sample), sample["quality"].to_numpy()


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    n_lines = np.bincount(rows, minlength=len(texts))
    return n_lines, n_lines - _count_distinct_per_row(
        factorize(lines.flatten().filter(has_word)), rows, len(texts)
    )


def _count_distinct_per_row(
    codes: np.ndarray, rows: np.ndarray, n_rows: int
) -> np.ndarray:
    pairs = np.sort(codes * n_rows + rows)
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) > 0] % max(n_rows, 1), minlength=n_rows
    )
