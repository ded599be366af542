"""Every query expressible in plain SQL must return the same rows as its DuckDB reference SQL.

Spark planning dominates the runtime on small tables, so the selected queries run concurrently
and each test retrieves the result for its own query.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from aulario.catalogue import discover_queries, has_duckdb_sql
from tests.support import LARGE_DATA_CONF, assert_matches_sql, configured

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_duckdb_sql(name)]

# Reports that return a fixed number of rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "column_profile": 18,
    "row_counts": 4,
}


def _check_selected_queries(request, check):
    """Run ``check`` for the query of every selected test that uses the requesting fixture."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, name) for name in query_names}


def _make_sql_check(spark, input_dir):
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, input_dir), input_dir, name
    )


@pytest.fixture(scope="module")
def on_test_tables(request, spark, data_dir):
    return _check_selected_queries(request, _make_sql_check(spark, data_dir))


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    with configured(spark, LARGE_DATA_CONF):
        return _check_selected_queries(request, _make_sql_check(spark, odd_dir))


@pytest.fixture(scope="module")
def on_nulls_and_repeats(request, spark, given_odd_dir):
    return _check_selected_queries(request, _make_sql_check(spark, given_odd_dir))


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return _check_selected_queries(
        request, lambda name: QUERIES[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_expected_row_count(on_empty_tables, name):
    assert len(on_empty_tables[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
