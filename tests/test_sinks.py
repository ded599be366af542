"""Tests for stored tables, exports, the catalog, the event log and SQL databases."""

import csv
import json
import math
from pathlib import Path

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from aulario import storage
from aulario.sinks import versions
from aulario.sinks.jdbc import SqlDatabase
from aulario.sinks.tables import MAX_LIVE_VERSIONS, StoredTable
from tests.support import assert_rows_equal, configured, create_df, collect_tuples

KEY_VALUE_SCHEMA = "k string, v bigint"


def create_failing_df(spark):
    value = F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("lost")))
    return spark.range(4).select(
        F.col("id").cast("string").alias("k"), value.alias("v")
    )


def read_output_text(path: str) -> str:
    return "".join(
        part_file.read_bytes().decode()
        for part_file in sorted(Path(path).glob("part-*"))
    )


def add_up(rows):
    return rows.groupBy("k").agg(F.sum("v").alias("v"))


def test_failed_write_preserves_last_committed_version(spark, folder):
    table = StoredTable(folder)
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "first")
    with pytest.raises(PySparkException):
        table.replace(create_failing_df(spark), "second")
    assert_rows_equal(StoredTable(folder).read(), [("a", 1)])
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]), "second")
    assert_rows_equal(StoredTable(folder).read(), [("b", 2)])


def test_replace_supersedes_old_versions_without_deleting_files(spark, folder):
    unrelated_file = Path(folder.create().path) / "notes.txt"
    unrelated_file.write_text("not ours")
    table = StoredTable(folder)
    previous_df = table.replace(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    table.replace(previous_df.withColumn("v", F.col("v") + 1))
    assert collect_tuples(previous_df) == [("a", 1)] and collect_tuples(
        table.read()
    ) == [("a", 2)]
    assert unrelated_file.exists()
    assert [Path(path).name for path in versions.superseded_paths(folder)] == [
        "v000001.full"
    ]


def test_merge_is_idempotent_per_batch_after_compaction(spark, folder):
    num_batches = MAX_LIVE_VERSIONS + 3
    for batch_id in [*range(num_batches), 0, num_batches - 1]:
        batch_df = create_df(
            spark, KEY_VALUE_SCHEMA, [(None, 1), (None, 1), (f"k{batch_id}", batch_id)]
        )
        StoredTable(folder, ["k"]).merge(batch_df, add_up, batch_id)
    expected = [
        (None, 2 * num_batches),
        *((f"k{batch_id}", batch_id) for batch_id in range(num_batches)),
    ]
    assert_rows_equal(StoredTable(folder, ["k"]).read(), expected)
    assert len(versions.list_live_versions(folder)) == 3


@pytest.mark.parametrize("keys", [["k"], []])
def test_small_writes_are_compacted_without_rewriting_a_large_table(
    spark, folder, keys
):
    table = StoredTable(folder, keys)
    table.replace(spark.range(50_000).selectExpr("string(id) AS k", "0L AS v"))
    for batch_id in range(MAX_LIVE_VERSIONS + 1):
        table.append(create_df(spark, KEY_VALUE_SCHEMA, [("7", batch_id)]), batch_id)
    assert [version.kind for version in versions.list_live_versions(folder)] == [
        "full",
        "from2",
        "part",
    ]
    expected = [MAX_LIVE_VERSIONS] if keys else [0, *range(MAX_LIVE_VERSIONS + 1)]
    assert_rows_equal(
        table.read().where("k = '7'"), [("7", value) for value in expected]
    )
    assert len(versions.superseded_paths(folder)) == MAX_LIVE_VERSIONS


def test_superseded_paths_exclude_latest_batch(spark, folder):
    table = StoredTable(folder, ["k"])
    for batch_id in range(MAX_LIVE_VERSIONS + 1):
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("a", batch_id)]), batch_id)
    assert len(versions.list_live_versions(folder)) == 1
    superseded_batch_ids = sorted(
        int(path.rpartition(".")[2]) for path in versions.superseded_paths(folder)
    )
    assert superseded_batch_ids == list(range(MAX_LIVE_VERSIONS))


def test_invalid_table_operations_raise_errors(spark, folder):
    empty_df = create_df(spark, KEY_VALUE_SCHEMA, [])
    with pytest.raises(FileNotFoundError):
        StoredTable(folder).read()
    with pytest.raises(ValueError, match="no key"):
        StoredTable(folder).upsert(empty_df)
    with pytest.raises(ValueError, match="letters and digits"):
        StoredTable(folder).append(empty_df, "../elsewhere")


def test_sql_database_round_trip(spark):
    database = SqlDatabase.of_session(spark)
    ddl = "id string, text string, score double"
    rows = [("", "ñ𝒳' \"\n" * 2000, 4.2), ("b", None, None), ("b", None, None)]
    database.replace_tables(
        {"scores": create_df(spark, KEY_VALUE_SCHEMA, [("old", 1)])}
    )
    database.replace_tables({"scores": create_df(spark, ddl, rows)}, indexed="id")
    with pytest.raises(PySparkException):
        database.replace_tables(
            {
                "scores": create_df(spark, KEY_VALUE_SCHEMA, []),
                "other": create_failing_df(spark),
            }
        )
    assert_rows_equal(database.read("scores"), rows)

    database.upsert(
        "runs", create_df(spark, ddl, [("a", "x", 1.0), ("b", "y", 2.0)]), "id"
    )
    for _ in range(2):
        database.upsert(
            "runs",
            create_df(spark, ddl, [("b", None, math.nan), ("c", "z" * 900, 3.0)]),
            "id",
        )
    assert_rows_equal(
        database.read("runs"),
        [("a", "x", 1.0), ("b", None, None), ("c", "z" * 900, 3.0)],
    )


def test_sql_types_and_keys_do_not_depend_on_the_values(spark):
    database = SqlDatabase.of_session(spark)
    database.code_width = 5
    database.replace_tables(
        {"pairs": create_df(spark, KEY_VALUE_SCHEMA, [(None, 1), ("", 2), ("", 3)])},
        indexed="k",
    )
    with pytest.raises(Py4JJavaError, match="truncation"):
        database.replace_tables(
            {"pairs": create_df(spark, KEY_VALUE_SCHEMA, [("too long", 1)])},
            indexed="k",
        )
    assert_rows_equal(
        database.read('(SELECT "k", SUM("v") AS v FROM pairs GROUP BY "k") sums'),
        [(None, 1), ("", 5)],
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.upsert(
            "runs", create_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2)]), "k"
        )


def test_duplicate_rows_from_task_retries_are_not_published(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    duplicated_tables = []

    def duplicate_first_write(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if not duplicated_tables:
            duplicated_tables.append(table)
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database = SqlDatabase.of_session(spark)
    database.replace_tables({"pairs": create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])})
    assert duplicated_tables and collect_tuples(database.read("pairs")) == [("a", 1)]


def test_scratch_folder_is_created_under_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert (
                Path(storage.create_scratch_folder(spark, "test").path).parent
                == tmp_path
            )


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    existing_folder = storage.create_scratch_folder(spark, "before")
    with storage.scratch_scope():
        scoped_folder = storage.create_scratch_folder(spark, "within")
    assert existing_folder.exists() and not scoped_folder.exists()
