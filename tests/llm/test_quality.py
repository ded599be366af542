"""Tests for text statistics, boosted trees and rule ensembles, using synthetic low-quality texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aulario.llm.boosting import BoostingParams, fit_forest, sigmoid
from aulario.llm.quality_rules import apply_quality_rules, fit_quality_forest
from aulario.llm.rule_ensemble import (
    drop_low_quality,
    fit_rule_ensemble,
    fit_lasso_logistic,
    score_quality,
)
from aulario.llm.text_statistics import COUNT_COLUMNS, measure, collect_training_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_words,
    generate_prose,
    with_extra_columns,
    split_words,
)
from tests.support import collect_dicts, create_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def example(doc_id):
    text = generate_prose(60 + doc_id % 200, doc_id)
    low_quality_texts = {
        0: text.upper().replace(" ", "!! "),
        1: text.replace(" ", "### "),
        2: text.replace(" ", " | "),
    }
    return low_quality_texts.get(doc_id % 12, text), int(
        doc_id % 12 not in low_quality_texts
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return 1,200 documents and labels for the first 900, with 3% label noise."""
    rng = random.Random(0)
    examples = [example(doc_id) for doc_id in range(1200)]
    labels = [
        (doc_id, label ^ (rng.random() < 0.03))
        for doc_id, (_, label) in enumerate(examples[:900])
    ]
    documents_df = create_df(
        spark,
        TEXTS_SCHEMA,
        [(doc_id, text) for doc_id, (text, _) in enumerate(examples)],
    )
    return documents_df, create_df(spark, LABELS_SCHEMA, labels)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab𝒳#< \n\r ", max_size=60), max_size=6))
def test_counts_match_plain_python(texts):
    texts += EDGE_CASE_TEXTS
    assert collect_tuples(
        measure(pa.array(texts, pa.string())[1:]).select(COUNT_COLUMNS)
    ) == list(map(plain_counts, texts[1:]))


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(12 * features[:, 0]) + np.sin(9 * features[:, 1]) + features[:, 2] > 0.5
    ).astype(float)

    def get_probability_deltas(forest, feature_index):
        grid = np.repeat(rng.random((50, 1, 3)), 100, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 100)
        return np.diff(forest.probability(grid.reshape(-1, 3)).reshape(50, 100))

    unconstrained, constrained = (
        fit_forest(features, labels, BoostingParams(), monotone)
        for monotone in (None, [-1, 1, 0])
    )
    assert (
        get_probability_deltas(unconstrained, 0).max() > 0.1
        and np.mean((unconstrained.probability(features) > 0.5) == labels) > 0.9
    )
    assert (
        get_probability_deltas(constrained, 0).max() <= 1e-12
        and get_probability_deltas(constrained, 1).min() >= -1e-12
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 30)) < 0.3
    labels = (
        rng.random(2000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso_logistic(features, labels, penalty=30)
    gradient = (sigmoid(intercept + features @ weights) - labels) @ features
    assert list(np.flatnonzero(weights)) == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-30, 30], abs=0.1)
        and np.abs(gradient[2:]).max() < 30
    )


def test_rule_ensemble_is_sparse_accurate_and_matches_python_scoring(labelled):
    documents_df, labels_df = labelled
    ensemble = fit_rule_ensemble(documents_df, labels_df)
    assert 0 < len(ensemble.weights) < 30 and " if " in str(ensemble)
    held_out_rows = collect_dicts(
        score_quality(documents_df.where("doc_id >= 900"), ensemble)
    )
    assert (
        np.mean(
            [
                (row["score"] >= 0.3) == example(row["doc_id"])[1]
                for row in held_out_rows
            ]
        )
        >= 0.99
    )
    for row, statistics in zip(
        held_out_rows,
        measure(pa.array([row["text"] for row in held_out_rows])).to_pylist(),
    ):
        matched_weights = (
            weight
            for rule, weight in ensemble.weights.items()
            if all(c.holds(statistics) for c in rule)
        )
        assert row["score"] == pytest.approx(
            sigmoid(ensemble.intercept + sum(matched_weights))
        )


def test_forest_classifies_held_out_documents(labelled):
    documents_df, labels_df = labelled
    held_out_rows = collect_dicts(
        apply_quality_rules(
            documents_df.where("doc_id >= 900"),
            fit_quality_forest(documents_df, labels_df),
        )
    )
    assert (
        np.mean([row["kept"] == example(row["doc_id"])[1] for row in held_out_rows])
        >= 0.99
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    documents_df, labels_df = labelled
    first_sample, second_sample = (
        collect_training_sample(
            documents_df.repartition(n), labels_df.repartition(n), 50
        )[0]
        for n in (1, 5)
    )
    assert len(first_sample) == 50 and np.array_equal(first_sample, second_sample)


def test_ignores_null_or_unmatched_labels_and_averages_conflicting_labels(spark):
    documents_df = with_extra_columns(
        create_df(spark, TEXTS_SCHEMA, [(1, "a"), (1, "a"), (2, None), (None, "b")]),
        "quality",
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(1, 0), (1, 1), (2, None), (None, 1), (9, 1)]
    )
    assert collect_training_sample(documents_df, labels_df, 10)[1].tolist() == [0.5]


def test_base_rule_thresholds_apply_without_labels(spark):
    words = generate_words(60, 0)
    texts = [words[:49], words[:50], words[:45] + words[:15], words[:44] + words[:16]]
    documents_df = create_df(spark, TEXTS_SCHEMA, enumerate(map(" ".join, texts)))
    classified_df = apply_quality_rules(
        documents_df,
        fit_quality_forest(documents_df, create_df(spark, LABELS_SCHEMA, [])),
    )
    results = collect_tuples(
        classified_df.orderBy("doc_id").select("base_failed", "kept", "probability")
    )
    assert results == [
        (True, False, 0.5),
        (False, True, 0.5),
        (False, True, 0.5),
        (True, False, 0.5),
    ]


def test_handles_edge_cases_column_collisions_and_empty_input(spark, labelled):
    ensemble = fit_rule_ensemble(*labelled)
    forest = fit_quality_forest(*labelled)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(400_000, "long")]
    edge_case_df = with_extra_columns(
        create_df(spark, TEXTS_SCHEMA, [(None, text) for text in texts]),
        "statistics",
        "found",
        "score",
        "kept",
    )
    scored = collect_dicts(score_quality(edge_case_df, ensemble))
    classified = collect_dicts(apply_quality_rules(edge_case_df, forest))
    assert all(
        0 <= row["score"] <= 1 and row["statistics"] == "statistics" for row in scored
    )
    assert scored[0]["score"] == scored[1]["score"] and scored[:8] == scored[8:16]
    assert [row["kept"] for row in classified] == [False] * 16 + [True] and classified[
        -1
    ]["n_words"] == 400_000
    assert collect_tuples(
        drop_low_quality(edge_case_df, ensemble, 0)
    ) == collect_tuples(edge_case_df)

    empty_df = create_df(spark, TEXTS_SCHEMA, [])
    untrained = fit_rule_ensemble(empty_df, create_df(spark, LABELS_SCHEMA, []))
    assert {
        row["score"] for row in collect_dicts(score_quality(edge_case_df, untrained))
    } == {0.5}
    assert (
        score_quality(empty_df, ensemble).collect()
        == apply_quality_rules(empty_df, forest).collect()
        == []
    )
