"""Tests for the number of rows that jobs read, measured with Spark task metrics."""

import json
from contextlib import contextmanager, suppress
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from aulario.catalogue import discover_queries
from aulario.incremental.grades import CurrentScores
from aulario.operators.skew import HOT_KEY_ROWS_OPTION
from aulario.schemas import ENROLLMENTS, FINAL_DATASET, GRADES, SOURCES, STUDENTS
from aulario.sinks.tables import StoredTable
from aulario.sources.landed import read_table
from aulario.streaming.runs import ExportMatcher
from aulario.streaming.summary import LiveStudentSummary
from tests.support import LARGE_DATA_CONF, configured, collect_tuples
from tests.test_plans import get_explain_output
from tests.test_sinks import add_up
from tests.test_streaming import write_to_inbox

HISTORY_ROWS = 100_000


@contextmanager
def metered(spark):
    """Count the input records of stages run in the block, setting ``read`` on the yielded object on exit."""
    scala_context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        return scala_context.dagScheduler().nextStageId()

    metrics = SimpleNamespace(read=0)
    first_stage_id = get_next_stage_id()
    yield metrics
    scala_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, get_next_stage_id()):
        # Skipped stages may already have been evicted from the status store.
        with suppress(Py4JJavaError):
            metrics.read += (
                scala_context.statusStore().lastStageAttempt(stage_id).inputRecords()
            )


@pytest.mark.parametrize(("name", "scans"), [("final_dataset", 2)])
def test_large_grades_table_needs_no_extra_scans(spark, data_dir, name, scans):
    grade_count = read_table(spark, data_dir, GRADES).count()
    with configured(spark, {**LARGE_DATA_CONF, HOT_KEY_ROWS_OPTION: "1000"}), metered(
        spark
    ) as metrics:
        discover_queries()[name](spark, data_dir).write.format("noop").mode(
            "append"
        ).save()
    assert round(metrics.read / grade_count) == scans


@pytest.mark.parametrize("name", ["standardized_scores"])
def test_grades_are_shuffled_by_delivery_only_once(
    spark, as_if_large, small_data_dir, monkeypatch, name
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_explain_output(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_explain_output(discover_queries()[name](spark, small_data_dir)))
    assert "".join(plans).count("Left keys [2]: [lote") == 1


def test_single_row_merge_avoids_full_table_scan(spark, folder):
    history_df = spark.range(HISTORY_ROWS, numPartitions=1).selectExpr(
        "string(xxhash64(id)) AS k", "1L AS v"
    )
    table = StoredTable(folder, ["k"])
    update_df = spark.range(1).selectExpr("string(xxhash64(id)) AS k", "2L AS v")
    table.replace(history_df)
    with metered(spark) as metrics:
        table.merge(update_df, add_up)
    assert 0 < metrics.read < HISTORY_ROWS / 20 and collect_tuples(
        table.read().agg(F.count("*"), F.max("v"))
    ) == [(HISTORY_ROWS, 3)]


def test_large_batch_is_detected_without_full_scan(spark, folder):
    table = StoredTable(folder, ["k"])
    batch_df = table.replace(
        spark.range(HISTORY_ROWS, numPartitions=1).selectExpr("string(id) AS k")
    )
    with metered(spark) as metrics:
        pruning_filter = table.near(batch_df)
    assert (
        0 < metrics.read < HISTORY_ROWS / 10
        and batch_df.where(pruning_filter).count() == HISTORY_ROWS
    )


def test_pruning_filter_includes_keys_that_follow_a_hot_key(spark, folder):
    table = StoredTable(folder, ["k"])
    df = table.replace(
        spark.range(HISTORY_ROWS, numPartitions=1).selectExpr(
            f"greatest(id, {HISTORY_ROWS - 3}) AS k"
        )
    )
    assert (
        df.where(table.near(df.where(F.col("k") != HISTORY_ROWS - 2))).count()
        == HISTORY_ROWS - 1
    )


@pytest.mark.parametrize(("corrections", "share"), [(1, 0.05), (500, 0.2)])
def test_corrections_read_only_the_affected_year(spark, folder, corrections, share):
    def create_grades(count, score):
        key_exprs = (
            "string(id % 10000) AS id_alumno",
            "string(2010 + id DIV 10000) AS anio",
            "'1' AS periodo",
        )
        value_exprs = (
            f"{score}D AS nota",
            f"{score}L AS fila",
            "timestamp_ntz '2025-03-03' AS registrado",
        )
        return spark.range(count, numPartitions=1).selectExpr(
            *key_exprs, "'Arte' AS asignatura", *value_exprs
        )

    table = CurrentScores(folder)
    table.apply(create_grades(HISTORY_ROWS, 2), "history")
    with metered(spark) as metrics:
        table.apply(create_grades(corrections, 4), "corrections")
    assert 0 < metrics.read < HISTORY_ROWS * share
    score_counts_df = table.read().groupBy("nota", "versions").count()
    assert sorted(collect_tuples(score_counts_df)) == [
        (2.0, 1, HISTORY_ROWS - corrections),
        (4.0, 2, corrections),
    ]


def test_rescaling_one_delivery_avoids_full_history_scan(spark, folder):
    def create_grades(first_id, count, score):
        columns = (
            "id % 1000 AS lote",
            "string(id % 5000) AS id_alumno",
            "'Arte' AS asignatura",
            f"'{score}' AS nota",
        )
        return spark.range(first_id, first_id + count, numPartitions=1).selectExpr(
            "id AS fila", *columns
        )

    job = LiveStudentSummary(folder)
    job.catch_up(write_to_inbox(create_grades(0, HISTORY_ROWS, 4), folder))
    with metered(spark) as metrics:
        job.catch_up(write_to_inbox(create_grades(HISTORY_ROWS, 1, 80), folder))
    assert (
        0 < metrics.read < HISTORY_ROWS / 10
        and job.read().where("nota_minima = 0.2").count() == 5
    )


def test_late_log_lines_read_only_the_affected_days(spark, folder):
    def create_log_lines(ids_df, first_id, event):
        received_at_expr = (
            "timestamp_ntz '2025-01-01' + id * INTERVAL 20 MINUTE AS recibido"
        )
        return ids_df.selectExpr(
            f"id + {first_id} AS linea_id",
            "'p' AS log_path",
            f"'{event}' AS linea",
            received_at_expr,
        )

    job = ExportMatcher(folder)
    runs_df = spark.range(HISTORY_ROWS, numPartitions=1)
    job.catch_up(
        write_to_inbox(
            create_log_lines(runs_df, 0, '{"run_id": "r", "status": "OK"}'), folder
        )
    )
    first_and_last_df = spark.range(0, HISTORY_ROWS, HISTORY_ROWS - 1)
    with metered(spark) as metrics:
        job.catch_up(
            write_to_inbox(
                create_log_lines(
                    first_and_last_df, HISTORY_ROWS, '{"event": "export_done"}'
                ),
                folder,
            )
        )
    assert (
        0 < metrics.read < HISTORY_ROWS / 3
        and job.read().where("wait_s = 0").count() == 2
    )
