"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aulario.llm import near_duplicates
from aulario.llm.minhash import MinHash, to_signature_matrix, prune_candidate_pairs
from aulario.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_words,
    with_extra_columns,
    split_words,
)
from tests.support import assert_rows_equal, create_df


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_duplicate_groups(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 80 * len(shingle_sets[left] | shingle_sets[right]):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingle_sets
    ]


def replace_random_words(words, num_edits, seed):
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"new{seed}-{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def generate_borderline_texts():
    """Generate copies on both sides of the threshold, an edit chain with dissimilar ends, and texts sharing a passage."""
    original, chain, passage = (
        generate_words(100, seed) for seed in ("original", "chain", "passage")
    )
    texts = [
        original,
        *(replace_random_words(original, 2 + i % 6, i) for i in range(90)),
    ]
    for step in range(25):
        texts.append(chain := replace_random_words(chain, 4, f"step{step}"))
    texts += [passage + generate_words(14, seed) for seed in range(40)]
    return [
        *map(" ".join, texts),
        " ".join(original).upper(),
        "ONE",
        "one one",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]


@pytest.mark.parametrize(
    ("width", "tile_nodes"), [(2, 8), (5, near_duplicates.TILE_NODES)]
)
def test_matches_brute_force_regardless_of_tile_size(
    spark, monkeypatch, width, tile_nodes
):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", tile_nodes)
    texts = generate_borderline_texts()
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    groups_df = find_near_duplicate_groups(
        create_df(spark, TEXTS_SCHEMA, rows).repartition(3),
        MinHash(shingle_words=width),
    )
    assert_rows_equal(groups_df, brute_force_duplicate_groups(rows, width))


def test_sequential_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash = MinHash(shingle_words=1)
    indices = np.arange(300)
    originals = [generate_words(90, seed) for seed in range(300)]

    def count_retained_pairs(edits):
        copies = [replace_random_words(words, edits, "copy") for words in originals]
        signatures = minhash.sketch(pa.array(map(" ".join, originals + copies))).field(
            "signature"
        )
        return len(
            prune_candidate_pairs(
                to_signature_matrix(signatures),
                indices,
                indices + 300,
                minhash.pruning_bounds(),
            )
        )

    assert (count_retained_pairs(edits=10), count_retained_pairs(edits=30)) == (300, 0)
    assert (
        MinHash(miss_probability=1e-9).pruning_bounds()[192]
        < minhash.pruning_bounds()[192]
    )


def test_exact_jaccard_links_pairs_at_threshold_but_not_below():
    texts = pa.array(["a b c d", "a b c d e", "a b c x"])
    assert MinHash(shingle_words=1).exact_links(
        texts, np.array([0, 0]), np.array([1, 2])
    ) == [(0, 1)]


def test_keeps_one_row_per_group_with_null_ids_duplicates_long_texts_and_column_collisions(
    spark,
):
    words = generate_words(200_000, "long")
    near_duplicate = " ".join(replace_random_words(words, 500, 1))
    same_prefix = " ".join(words[:100_000] + generate_words(100_000, 2))
    expected_rows = [
        (1, near_duplicate),
        (3, same_prefix),
        (4, "twice"),
        (5, None),
        (6, None),
        (None, "no id"),
        (None, "other"),
    ]
    duplicate_rows = [
        (2, " ".join(words)),
        (4, "twice"),
        (None, "Twice"),
        (None, "no id"),
    ]
    extra_columns = ("key", "copy", "node", "kept", "a.b")
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(
            create_df(spark, TEXTS_SCHEMA, expected_rows + duplicate_rows),
            *extra_columns,
        )
    )
    assert deduplicated_df.columns == ["doc_id", "text", *extra_columns]
    assert_rows_equal(
        deduplicated_df, [(*row, *extra_columns) for row in expected_rows]
    )


def test_returns_one_row_per_input_row_with_duplicate_and_null_ids(spark):
    groups_df = find_near_duplicate_groups(
        create_df(
            spark, TEXTS_SCHEMA, [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "b")]
        )
    )
    assert_rows_equal(
        groups_df,
        [(1, 1, 1, True)] * 2
        + [(2, 1, 1, False), (2, 1, 2, True), (None, 1, 2, False)],
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        find_near_duplicate_groups(create_df(spark, TEXTS_SCHEMA, [])).collect() == []
    )
