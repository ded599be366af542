"""Tests for per-source mixing targets and the subset-sum selection that meets them."""

import random
from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aulario.llm.mixing import bounded_knapsack, fit_budget, mix_sources, plan_mix
from tests.llm.corpus import with_extra_columns
from tests.support import assert_rows_equal, collect_dicts, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def summarize_by_source(plan_df):
    totals, targets = Counter(), {}
    for row in collect_dicts(plan_df):
        totals[row["source"]] += row["size"] * row["copies"]
        targets[row["source"]] = row["target"]
    return totals, targets


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 4)), min_size=1, max_size=4),
    st.integers(0, 150),
)
def test_knapsack_finds_sum_closest_to_budget(histogram, budget):
    lengths, counts = np.array(histogram).T
    selected = bounded_knapsack(lengths, counts, budget)
    sums = {
        int(lengths @ choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    assert np.all(selected <= counts) and lengths @ selected == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.random.default_rng(0).permutation(np.arange(1, 20_000))
    counts = 10**9 // lengths
    budget = int(lengths @ counts) // 3
    selected = fit_budget(lengths, counts, budget, 16_384)
    assert lengths @ selected == budget and np.allclose(
        selected / counts, 1 / 3, atol=0.001
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, either_size):
    sizes = {"B": 10, "a": 1000, "é": 380, None: 610}
    rows = [
        (None, "word " * 10, source)
        for source, size in sizes.items()
        for _ in range(size // 10)
    ]
    plan_df = plan_mix(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        (3, 1, 2),
        budget_share=1.5,
        max_epochs=2,
    )
    totals, targets = summarize_by_source(plan_df)
    assert (
        targets == pytest.approx({"B": 20, "a": 1000, "é": 760, None: 1220})
        and totals == targets
    )


def test_targets_for_many_sources_match_iterative_redistribution(spark, as_if_large):
    sizes = {
        f"host{i:03}": size
        for i, size in enumerate(random.Random(1).choices(range(60), k=300))
    }
    weights = dict(zip(sizes, cycle((3, 1, 2, 5, 4, 1, 0))))
    capped, uncapped = {}, dict(weights)
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        if not (
            over_cap := {
                host: 2 * sizes[host]
                for host in uncapped
                if rate * weights[host] > 2 * sizes[host]
            }
        ):
            break
        capped, uncapped = capped | over_cap, {
            host: weights[host] for host in uncapped if host not in over_cap
        }
    documents_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, "w " * size, host) for host, size in sizes.items()],
    )
    _, targets = summarize_by_source(
        plan_mix(documents_df, (3, 1, 2, 5, 4, 1, 0), budget_share=1.5, max_epochs=2)
    )
    assert capped and targets == pytest.approx(
        capped | {host: rate * weight for host, weight in uncapped.items()}
    )


def test_targets_are_met_and_selection_depends_only_on_seed(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(0, 400), rng.choice("aab")) for doc_id in range(900)
    ]
    documents_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, (900, "w " * 50_000, "a"), (901, None, "b"), (902, "w", "unlisted")],
    )

    def build_plan(num_partitions, seed):
        return plan_mix(
            documents_df.repartition(num_partitions),
            {"a": 1, "b": 1},
            budget_share=0.7,
            max_epochs=2,
            seed=seed,
        )

    baseline_df = build_plan(1, seed=0)
    totals, targets = summarize_by_source(baseline_df)
    assert (
        totals == Counter({source: round(target) for source, target in targets.items()})
        and not totals["unlisted"]
    )
    assert_rows_equal(build_plan(5, seed=0), baseline_df)
    assert not build_plan(1, seed=1).exceptAll(baseline_df).isEmpty()


def test_mix_upsamples_whole_rows_and_preserves_colliding_columns(spark):
    extra_columns = ("size", "copies", "cell", "draw", "target", "copy")
    rows = [(1, "a b", "s"), (2, "", "s"), (3, None, "wordless")]
    mixed_df = mix_sources(
        with_extra_columns(create_df(spark, DOCUMENTS_SCHEMA, rows), *extra_columns),
        [1],
        budget_share=2,
        max_epochs=2,
    )
    assert_rows_equal(mixed_df, [(*row, *extra_columns) for row in rows[:2]] * 2)


def test_empty_input_returns_empty_mix_and_negative_weights_raise(spark):
    assert mix_sources(create_df(spark, DOCUMENTS_SCHEMA, []), [1]).collect() == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(create_df(spark, DOCUMENTS_SCHEMA, []), [1, -1])
