"""Cross-document substring deduplication using Rabin-Karp hashes of sliding word windows."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulario.llm.frames import AliasedFrame, chunked_udf, get_chunk_slices
from aulario.llm.words import (
    HASH_BASES,
    Words,
    factorize,
    lengths_to_offsets,
    rabin_karp,
    mix64,
)

_WINDOW_BATCH_SCHEMA = (
    "bucket int, settled_by long, hash array<long>, doc_id array<long>"
)
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, stop: long>>, kept_text string"


def remove_repeated_passages(documents: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``removed`` (maximal half-open intervals of zero-based word positions)
    and ``kept_text`` (the remaining words, joined by single spaces). These overwrite columns of the same
    name; other columns pass through. Windows are matched against the input, not the deduplicated text.

    Returns one row per input row, so empty input gives empty output. Null and empty texts have no words,
    and long texts are not truncated. Duplicates within a text or between rows with the same ID are kept.
    Rows with a null ID are excluded from matching and keep all their words.

    Windows are considered equal if their 64-bit hashes match within a partition chosen by a second hash.
    With ten million windows per shuffle partition, the false positive rate is one window in 10^12.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    aliased = AliasedFrame(documents)
    doc_id = aliased["doc_id"].cast("long")
    text = aliased["text"].cast("string")
    docs_with_id = aliased.rows.select(
        doc_id.alias("doc_id"), text.alias("text")
    ).dropna(subset="doc_id")
    duplicates = _find_duplicate_windows(docs_with_id, window_words)
    # Use the text hash as the join key for null IDs to avoid skewing them all into one task.
    joined = aliased.rows.join(
        duplicates, F.coalesce(doc_id, F.xxhash64(text)) == F.col("doc_id"), "left"
    )
    deduplicate_udf = chunked_udf(
        partial(_remove_duplicate_spans, width=window_words), _RESULT_SCHEMA
    )
    result = joined.withColumn(
        "outcome", deduplicate_udf(text, F.when(doc_id.isNotNull(), F.col("hashes")))
    )
    fields = ("n_words", "n_removed", "removed", "kept_text")
    return aliased.restore(result, **{name: F.col("outcome")[name] for name in fields})


def _find_duplicate_windows(documents: DataFrame, width: int) -> DataFrame:
    """For each ``doc_id``, return the ``hashes`` of its windows that also occur in a document with a smaller ID.

    Windows are packed into arrays per chunk and partition, halving the shuffle size compared with separate rows.
    """
    n_buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in get_chunk_slices(batch["text"]):
                yield from _batch_windows_by_partition(
                    batch[chunk_slice].sort_by("doc_id"), width, n_buckets
                )

    min_doc_id = F.min("doc_id").over(
        Window.partitionBy("hash", "bucket", "settled_by")
    )
    return (
        documents.mapInArrow(pack_windows, _WINDOW_BATCH_SCHEMA)
        .repartitionById(n_buckets, "bucket")
        .select("bucket", "settled_by", F.inline(F.arrays_zip("hash", "doc_id")))
        .withColumn("first_holder", min_doc_id)
        .where(
            F.col("settled_by").isNotNull() | (F.col("doc_id") > F.col("first_holder"))
        )
        .groupBy("doc_id")
        .agg(F.collect_list("hash").alias("hashes"))
    )


def _batch_windows_by_partition(
    chunk: pa.RecordBatch, width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's window hashes grouped by partition. The chunk must be sorted by ``doc_id``.

    Only a window's first occurrence in the chunk is compared across chunks. Occurrences in later documents are
    known duplicates, salted per chunk via ``settled_by`` so a passage in every document doesn't become a hot key.
    """
    words = Words.of(chunk["text"])
    starts, stops = words.windows(width)
    if not len(starts):
        return
    word_hashes = words.hashes()
    hashes = rabin_karp(word_hashes, starts, stops).view(np.int64)
    bucket_ids = (
        mix64(rabin_karp(word_hashes, starts, stops, HASH_BASES[1]))
        % np.uint64(n_buckets)
    ).astype(np.int32)
    doc_ids = chunk["doc_id"].to_numpy()[words.rows[starts]]
    codes = factorize(hashes)
    first_idx = _first_occurrence_indices(codes)
    dup_idx = np.flatnonzero(doc_ids > doc_ids[first_idx][codes])
    dup_idx = dup_idx[
        _first_occurrence_indices(
            factorize(codes[dup_idx] * len(chunk) + words.rows[starts[dup_idx]])
        )
    ]
    for indices, salt in ((first_idx, None), (dup_idx, int(doc_ids[-1]))):
        indices = indices[np.argsort(bucket_ids[indices], kind="stable")]
        unique_buckets, sizes = np.unique(bucket_ids[indices], return_counts=True)
        yield pa.record_batch(
            {
                "bucket": unique_buckets,
                "settled_by": pa.array([salt] * len(unique_buckets), pa.int64()),
                "hash": pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes), hashes[indices]
                ),
                "doc_id": pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes), doc_ids[indices]
                ),
            }
        )


def _first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code. ``codes`` must come from ``factorize``."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def _remove_duplicate_spans(
    texts: pa.Array, repeated: pa.Array, width: int
) -> pa.StructArray:
    """Merge the windows matching each text's ``repeated`` hashes into intervals, and remove them."""
    words = Words.of(texts)
    offsets = lengths_to_offsets(words.counts)
    starts, stops = words.windows(width)
    hashes = rabin_karp(words.hashes(), starts, stops).view(np.int64)
    window_offsets = np.searchsorted(starts, offsets)
    keep_mask = np.ones(len(words.codes), bool)
    intervals = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(repeated.is_valid()):
        row_hashes = hashes[window_offsets[row] : window_offsets[row + 1]]
        intervals[row] = _merge_windows(
            np.flatnonzero(pc.is_in(row_hashes, repeated[row].values)), width
        )
        for start, stop in intervals[row]:
            keep_mask[offsets[row] + start : offsets[row] + stop] = False
    n_kept = words.total(keep_mask)
    kept_words = words.vocabulary.cast(pa.string()).take(words.codes[keep_mask])
    result = {
        "n_words": words.counts,
        "n_removed": words.counts - n_kept,
        "removed": pa.array(
            intervals, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
        ),
        "kept_text": pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(n_kept), kept_words), " "
        ),
    }
    return pa.record_batch(result).to_struct_array()


def _merge_windows(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into intervals. ``starts`` must be in ascending order."""
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1)
    return [(int(run[0]), int(run[-1]) + width) for run in runs if len(run)]
