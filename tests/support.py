"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from aulario.catalogue import get_duckdb_sql
from aulario.operators.joins import BROADCAST_BYTES_OPTION
from aulario.operators.skew import HOT_KEY_ROWS_OPTION

# Simulate large inputs: a few rows are enough to make a hot key, and no table qualifies for broadcast.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_OPTION: "3",
    BROADCAST_BYTES_OPTION: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def evaluate_column_function(
    spark: SparkSession, function, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    result_col: Column = function(F.col("value"))
    # The shuffle stops Spark from evaluating the rows at planning time, which would skip code generation.
    results_by_index = dict(
        collect_tuples(df.repartition(2).select("place", result_col.alias("result")))
    )
    return [results_by_index[index] for index in range(len(results_by_index))]


def _sort_key(value):
    if isinstance(value, float):
        return repr(round(value, 5) + 0.0)
    if isinstance(value, Mapping):
        return _sort_key(list(value.values()))
    if isinstance(value, (list, tuple)):
        return repr([_sort_key(item) for item in value])
    return repr(value)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    if isinstance(left, Mapping) and isinstance(right, Mapping):
        return list(left) == list(right) and _is_close(
            list(left.values()), list(right.values())
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and small floating-point differences."""
    actual_rows = collect_tuples(actual)
    expected_rows = (
        collect_tuples(expected) if isinstance(expected, DataFrame) else list(expected)
    )
    if sorted(map(repr, actual_rows)) == sorted(map(repr, expected_rows)):
        return
    actual_rows.sort(key=_sort_key)
    expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"\nfound  {actual_row!r:.900}\nwanted {expected_row!r:.900}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_sql_rows(data_dir: str, query_name: str) -> list[dict]:
    return run_sql(data_dir, get_duckdb_sql(query_name)).to_pylist()


def select(
    data_dir: str, columns: str, query_name: str, clauses: str = ""
) -> list[tuple]:
    """Select ``columns`` from the named query's reference SQL, with optional trailing ``clauses``."""
    return collect_tuples(
        run_sql(
            data_dir, f"SELECT {columns} FROM ({get_duckdb_sql(query_name)}) {clauses}"
        )
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that ``actual`` has the same schema and rows as the named query's reference SQL."""
    expected = run_sql(data_dir, get_duckdb_sql(query_name))
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    assert_rows_equal(actual, collect_tuples(expected))


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
