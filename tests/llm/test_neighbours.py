"""Tests for graph-based maximum inner product search, checked against brute force."""

import math

import numpy as np
import pytest

from aulario.llm import neighbours
from aulario.llm.neighbours import GraphIndex
from aulario.llm.pruned_graph import (
    GraphParams,
    beam_search,
    build_graph,
    get_insertion_order,
    robust_prune,
)
from tests.llm.corpus import with_extra_columns
from tests.support import assert_rows_equal, create_df, collect_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_vectors(kind: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, 48))
    if kind == "clusters":
        vectors = 0.3 * vectors + rng.normal(size=(40, 48))[rng.integers(0, 40, count)]
    if kind == "one_clump":
        vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        vectors * rng.lognormal(0, 0.5, (count, 1))
        if kind == "unequal_lengths"
        else vectors
    )


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, start=1)
        )


@pytest.mark.parametrize("kind", ["sphere", "clusters", "one_clump", "unequal_lengths"])
def test_single_graph_meets_recall_target(kind):
    queries, vectors = np.split(generate_vectors(kind, 2100), [100])
    vectors = vectors[get_insertion_order(vectors)]
    beams = beam_search(vectors, build_graph(vectors, GraphParams()), queries, 128)
    expected = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean([np.isin(top_k, beam).mean() for top_k, beam in zip(expected, beams)])
        >= 0.95
    )


def test_pruning_keeps_one_edge_per_direction():
    angles = np.array([0, 0.1, 0.11, 0.12, -0.5])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 1, -1, 4]]), GraphParams(3)
    ).tolist() == [[1, 4, -1]]


def test_sharded_index_covers_all_rows_and_meets_recall_target_across_query_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 50)
    vectors = generate_vectors("sphere", 1800)
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = GraphIndex.build(vectors_df, shard_rows=600)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    expected = list(brute_force_neighbours(vectors, range(0, 1800, 20), 20))
    assert sorted(
        vec_id
        for (ids,) in collect_tuples(index.nodes.select("vec_ids"))
        for vec_id in ids
    ) == list(range(1800))
    assert_rows_equal(index.exact_search(queries_df, 20), expected)
    assert_rows_equal(index.search(queries_df, 20).where("query_id = 0"), expected[:20])
    assert index.recall(queries_df, 20) >= 0.95


def test_handles_invalid_vectors_ties_duplicates_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [9.0, 9.0]),
        (1, [-1.0, 0.0]),
    ]
    rows = [
        *valid_rows,
        (4, [1.0] * 5000),
        (None, [7.0, 7.0]),
        *enumerate(invalid_vectors, start=5),
    ]
    vectors_df = with_extra_columns(
        create_df(spark, VECTORS_SCHEMA, rows), "shard", "score", "rank", "node"
    )
    neighbours_df = GraphIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0 OR vec_id > 3"), 20
    )
    assert_rows_equal(neighbours_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    single_row_df = create_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert (
        GraphIndex.build(empty_df).search(single_row_df, 5).collect()
        == GraphIndex.build(single_row_df).search(empty_df, 5).collect()
        == []
    )
