"""Tokenize batches of texts into flat word arrays. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers, which are invertible modulo 2^64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive range lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` as zero-based integer codes in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each output bit depends on all input bits."""
    for base in HASH_BASES:
        values = (values ^ (values >> np.uint64(32))) * np.uint64(base)
    return values ^ (values >> np.uint64(32))


def rabin_karp(
    tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Compute the polynomial hash modulo 2^64 of each span of ``tokens``, in constant time per span."""
    powers = np.cumprod(np.full(len(tokens), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 2**64), np.uint64))
    prefix_hashes = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * powers, out=prefix_hashes[1:])
    return (prefix_hashes[stops] - prefix_hashes[starts]) * inverse_powers[starts]


@dataclass(frozen=True)
class Words:
    """A tokenized batch, where word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_non_empty).dictionary_encode()
        row_indices = pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy()
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary,
            codes,
            row_indices,
            np.bincount(row_indices, minlength=len(texts)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def windows(
        self, width: int, *, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop indices of all sliding windows of ``width`` words within a text, in order.

        With ``keep_short``, a text with at least one word but fewer than ``width`` yields a single window.
        """
        offsets = lengths_to_offsets(self.counts)
        text_stops = offsets[self.rows + 1]
        is_window_start = np.arange(len(self.codes)) + width <= text_stops
        if keep_short:
            is_window_start[offsets[:-1][self.counts > 0]] = True
        starts = np.flatnonzero(is_window_start)
        return starts, np.minimum(starts + width, text_stops[starts])

    def window_codes(
        self, starts: np.ndarray, stops: np.ndarray, *, per_text: bool = False
    ) -> np.ndarray:
        """Encode windows with one integer code per distinct word sequence, scoped to each text if ``per_text``."""
        codes = self.rows[starts] if per_text else np.zeros(len(starts), np.int64)
        for offset in range(int((stops - starts).max(initial=0))):
            word_codes = np.where(
                starts + offset < stops,
                self.codes.take(starts + offset, mode="clip") + 1,
                0,
            )
            codes = factorize(codes * (len(self.vocabulary) + 1) + word_codes)
        return codes

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by at least one span."""
        size = len(self.codes) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
            )[:-1]
            > 0
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(word_values)[lengths_to_offsets(self.counts)])
