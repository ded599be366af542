"""Registry of built-in queries and the reference SQL that defines their expected results."""

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "records.queries",
    "plans.queries",
    "quality.queries",
    "incremental.queries",
    "identity.queries",
    "analytics.queries",
    "monitoring.queries",
    "streaming.queries",
    "models.queries",
    "records.steps",
    "plans.steps",
)


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions defined in the query modules, keyed by name."""
    modules = (importlib.import_module(f"aulario.{name}") for name in _QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def has_duckdb_sql(name: str) -> bool:
    return name in _load_sql_files()


def get_duckdb_sql(name: str) -> str:
    """Build a DuckDB statement over the landed tables that returns the expected rows of query ``name``.

    The statements are stored in each package's ``sql`` folder and used to validate the Spark jobs.
    A statement may reference another by name, which is then included as a common table expression.
    """
    sql_by_name = _load_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[cte_name]):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
