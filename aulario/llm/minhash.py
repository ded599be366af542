"""MinHash sketches and two-stage candidate pair verification: sequential Bayesian pruning, then exact Jaccard.

The sequential test is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012), using one byte per hash.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aulario.llm.words import (
    Words,
    lengths_to_offsets,
    rabin_karp,
    concat_ranges,
    mix64,
)

SKETCH_SCHEMA = "n_words long, n_shingles long, set_key binary, signature binary, buckets array<long>"

_CHANCE_AGREEMENT = 1 / 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings that control the similarity threshold and recall of near-duplicate detection.

    A text is represented by its set of ``shingle_words``-word shingles, after ASCII lowercasing; a shorter
    text is a single shingle. Texts with a Jaccard similarity of at least ``threshold`` are near duplicates.

    With the defaults, a pair exactly at the threshold shares no band with probability 6e-5, and a pair at
    0.85 with 3e-7. Signatures are then compared ``batch_hashes`` at a time, and the posterior probability
    that a pruned pair was a true match, summed over all batches, stays below ``miss_probability``. Increase
    ``band_hashes`` and ``bands`` together if unrelated texts share too many buckets.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_hashes: int = 6
    batch_hashes: int = 32
    miss_probability: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_hashes, self.batch_hashes) < 1:
            raise ValueError(
                "shingle_words, bands, band_hashes and batch_hashes must be at least 1"
            )
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold must lie in (0, 1] and miss_probability in (0, 1)"
            )

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_hashes

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute a ``SKETCH_SCHEMA`` struct per text. ``set_key`` is a 128-bit digest of its full shingle set."""
        words = Words.of(pc.ascii_lower(texts))
        starts, stops = words.windows(self.shingle_words, keep_short=True)
        shingle_sets = _distinct_values_per_row(
            mix64(rabin_karp(words.hashes(), starts, stops)),
            words.rows[starts],
            len(texts),
        )
        sizes = np.array([len(row) for row in shingle_sets], np.int64)
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        offsets = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = (
            np.random.default_rng(self.seed).integers(
                0, 2**32, self.n_hashes, np.uint32
            )
            | 1
        )
        min_hashes = np.zeros((self.n_hashes, len(texts)), np.uint64)
        for idx, multiplier in enumerate(multipliers):
            min_hashes[idx, sizes > 0] = np.minimum.reduceat(
                shingles * multiplier, offsets
            )
        mixed_hashes = mix64(
            min_hashes.T + (np.arange(self.n_hashes, dtype=np.uint64) << np.uint64(32))
        )
        buckets = (
            mixed_hashes.reshape(len(texts), self.bands, self.band_hashes)
            .sum(axis=2)
            .astype(np.int64)
        )
        sketches = {
            "n_words": words.counts,
            "n_shingles": sizes,
            "set_key": pa.array(
                [xxhash.xxh3_128_digest(row.tobytes()) for row in shingle_sets],
                pa.binary(),
            ),
            "signature": pa.array(
                [row.tobytes() for row in mixed_hashes.astype(np.uint8)], pa.binary()
            ),
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * self.bands, buckets.ravel()
            ),
        }
        return pa.record_batch(sketches).to_struct_array()

    def pruning_bounds(self) -> dict[int, int]:
        """Map each number of hashes compared to the minimum matches a pair needs to remain a candidate.

        The prior on the similarity is uniform, and its posterior is integrated on a grid.
        """
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) * _CHANCE_AGREEMENT
        batch_ends = [
            *range(self.batch_hashes, self.n_hashes, self.batch_hashes),
            self.n_hashes,
        ]
        bounds = {}
        for n_compared in batch_ends:
            n_matches = np.arange(n_compared)[:, None]
            log_likelihood = n_matches * np.log(match_prob) + (
                n_compared - n_matches
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            duplicate_prob = posterior[:, similarity >= self.threshold].sum(
                axis=1
            ) / posterior.sum(axis=1)
            bounds[n_compared] = int(
                (duplicate_prob < self.miss_probability / len(batch_ends)).sum()
            )
        return bounds

    def exact_links(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> list[tuple[int, int]]:
        """Verify the pairs ``left``, ``right`` of ``texts`` by exact Jaccard similarity, comparing actual words.

        Returns a spanning forest of the matching pairs, omitting edges between already connected texts.
        """
        words = Words.of(pc.ascii_lower(texts))
        starts, stops = words.windows(self.shingle_words, keep_short=True)
        shingle_sets = _distinct_values_per_row(
            words.window_codes(starts, stops), words.rows[starts], len(texts)
        )
        sizes = np.array([len(row) for row in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        offsets = lengths_to_offsets(sizes)
        cutoff = Fraction(self.threshold).limit_denominator(10**6)
        in_src_set = np.zeros(len(starts), np.int32)
        component_ids = np.arange(len(texts))
        edges = []
        order = np.argsort(left, kind="stable")
        srcs, group_starts = np.unique(left[order], return_index=True)
        for src, dsts in zip(srcs.tolist(), np.split(right[order], group_starts[1:])):
            dsts = dsts[component_ids[dsts] != component_ids[src]]
            if not len(dsts):
                continue
            in_src_set[shingle_sets[src]] = 1
            is_shared = in_src_set[shingles[concat_ranges(offsets[dsts], sizes[dsts])]]
            in_src_set[shingle_sets[src]] = 0
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[dsts])[:-1], dtype=np.int64
            )
            matches = dsts[
                cutoff.denominator * overlap
                >= cutoff.numerator * (sizes[src] + sizes[dsts] - overlap)
            ]
            matched_components, first_indices = np.unique(
                component_ids[matches], return_index=True
            )
            edges += [(src, dst) for dst in matches[first_indices].tolist()]
            component_ids[np.isin(component_ids, matched_components)] = component_ids[
                src
            ]
        return edges


def to_signature_matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of signatures to a byte matrix with one row per signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        len(signatures), -1
    )


def prune_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, bounds: dict[int, int]
) -> np.ndarray:
    """Return the indices of the row pairs ``left``, ``right`` that satisfy all ``pruning_bounds``."""
    candidates = np.arange(len(left))
    n_matches = np.zeros(len(left), np.int64)
    start = 0
    for stop, min_matches in bounds.items():
        batch = signatures[:, start:stop]
        n_matches = n_matches + np.count_nonzero(
            batch[left[candidates]] == batch[right[candidates]], axis=1
        )
        candidates = candidates[n_matches >= min_matches]
        n_matches = n_matches[n_matches >= min_matches]
        start = stop
    return candidates


def _distinct_values_per_row(
    values: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> list[np.ndarray]:
    """Return the sorted distinct ``values`` of each row. ``row_indices`` must be in ascending order."""
    sorted_rows = map(
        np.sort, np.split(values, np.searchsorted(row_indices, np.arange(1, n_rows)))
    )
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in sorted_rows
    ]
