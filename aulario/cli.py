"""The command line: run the daily refresh, check delivered files, and query the results."""

import argparse
import dataclasses
import inspect
import json
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from aulario.catalogue import discover_queries
from aulario.plans.refresh import DEFAULT_DATABASE, Target, refresh
from aulario.quality.files import get_file_verdicts
from aulario.schemas import SOURCES
from aulario.session import start_session
from aulario.settings import DEFAULTS, Settings
from aulario.sinks.jdbc import SqlDatabase
from aulario.sources import verdicts
from aulario.sources.deliveries import InputFolders
from aulario.storage import materialize

_PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.command(arguments)
    except (ValueError, OSError, AnalysisException) as error:
        print(f"aulario: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aulario", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, *parents) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--students", required=True, help="folder, file or glob of roster CSV"
    )
    input_parser.add_argument(
        "--grades", required=True, help="folder, file or glob of grade JSON"
    )
    input_parser.add_argument(
        "--enrollments", required=True, help="folder, file or glob of enrollment XML"
    )
    input_parser.add_argument(
        "--packed", action="store_true", help="inputs are Parquet, one file per row"
    )

    target_parser = argparse.ArgumentParser(add_help=False)
    target_parser.add_argument(
        "--output", required=True, help="folder of tables, exports and run records"
    )
    target_parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="their name in the catalog"
    )

    refresh_parser = add_command("refresh", _refresh, input_parser, target_parser)
    refresh_parser.add_argument(
        "--settings", help="YAML file with the pass mark and the scale"
    )
    refresh_parser.add_argument(
        "--strict", action="store_true", help="fail if any source file is rejected"
    )
    refresh_parser.add_argument(
        "--run-id", help="the run's id; an earlier id finishes that run from its stage"
    )
    refresh_parser.add_argument(
        "--jdbc-url",
        help="SQL database that also gets the tables, views and run record",
    )

    add_command("validate", _validate, input_parser)
    add_command("sql", _run_sql, target_parser).add_argument(
        "statement", help="a Spark SQL query"
    )
    add_command("superseded", _list_superseded, target_parser)
    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", help="a name from 'aulario list'")
    query_parser.add_argument(
        "--data", required=True, help="folder with the landed Parquet tables"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result as Parquet; else a preview"
    )
    return parser


def _get_input_folders(arguments: argparse.Namespace) -> InputFolders:
    return InputFolders(
        arguments.students, arguments.grades, arguments.enrollments, arguments.packed
    )


def _refresh(arguments: argparse.Namespace) -> int:
    """Load the delivered files, and publish tables, views and exports."""
    settings = (
        Settings.from_yaml(arguments.settings) if arguments.settings else DEFAULTS
    )
    if arguments.strict:
        settings = dataclasses.replace(settings, strict=True)
    spark = start_session()
    jdbc_database = (
        SqlDatabase.of_session(spark, arguments.jdbc_url)
        if arguments.jdbc_url
        else None
    )
    target = Target(spark, arguments.output, arguments.database, jdbc_database)
    result = refresh(_get_input_folders(arguments), target, settings, arguments.run_id)
    print(json.dumps(dataclasses.asdict(result), ensure_ascii=False))
    return 0


def _validate(arguments: argparse.Namespace) -> int:
    """Check the delivered files without loading them; the status is 1 if any is unusable."""
    spark = start_session()
    inputs = _get_input_folders(arguments)
    file_verdicts = materialize(
        get_file_verdicts({source: inputs.parsed(spark, source) for source in SOURCES})
    )
    file_verdicts.groupBy("source", "verdict").count().orderBy(
        "source", "verdict"
    ).show(truncate=False)
    invalid_files = file_verdicts.where(~verdicts.is_usable()).select("ruta", "reason")
    if invalid_files.isEmpty():
        return 0
    invalid_files.orderBy("ruta").show(_PREVIEW_ROWS, truncate=False)
    return 1


def _run_sql(arguments: argparse.Namespace) -> int:
    """Preview a SQL query on the published tables, the report views and etl_monitor."""
    spark = start_session()
    Target(spark, arguments.output, arguments.database).open_for_sql()
    spark.sql(arguments.statement).show(_PREVIEW_ROWS, truncate=False)
    return 0


def _list_superseded(arguments: argparse.Namespace) -> int:
    """List the superseded tables, exports and staging data that a retention job may delete between runs."""
    for path in Target(
        start_session(), arguments.output, arguments.database
    ).superseded_paths():
        print(path)
    return 0


def _list_queries(_: argparse.Namespace) -> int:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _run_query(arguments: argparse.Namespace) -> int:
    """Run a built-in query on a folder of landed tables."""
    query = discover_queries().get(arguments.name)
    if query is None:
        raise ValueError(f"there is no query {arguments.name!r}; see 'aulario list'")
    result = query(start_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(_PREVIEW_ROWS)
    return 0
