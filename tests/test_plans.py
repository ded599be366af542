"""Tests for the physical plan properties that determine whether jobs scale."""

import contextlib
import io
import re

import pytest

from aulario.catalogue import discover_queries
from tests.support import configured

QUERIES = discover_queries()

# Reports whose returned plan includes all of their processing of the grades table.
GRADE_REPORTS = [
    "final_dataset",
    "join_three_way",
    "configured_results",
    "rescale_modes",
    "missing_term_grades",
    "scale_decision_audit",
    "heavy_student_ids",
    "grade_cube",
    "term_report_cards",
    "subject_honor_roll",
    "at_risk_students",
    "student_term_trend",
    "class_transitions",
    "shift_comparison",
    "standardized_scores",
]


def get_explain_output(df, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


@pytest.mark.parametrize("name", GRADE_REPORTS)
def test_grade_reports_use_column_pruning_equi_joins_and_jit_compilable_code(
    spark, small_data_dir, name
):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        report_df = QUERIES[name](spark, small_data_dir)
        plan = get_explain_output(report_df)
        codegen = get_explain_output(report_df, "codegen")
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|observacion", plan)
    # The JVM does not JIT-compile methods of 8,000 bytes or more.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))) < 7_000


@pytest.mark.parametrize(
    ("name", "parser", "uses"),
    [
        ("load_grades", "from_json", 2),
        ("csv_scan", r"x\{FEFF\}", 2),
        ("load_enrollments", "read_batch", 1),
    ],
)
def test_files_are_parsed_once_and_without_a_shuffle(
    spark, small_data_dir, name, parser, uses
):
    plan = get_explain_output(QUERIES[name](spark, small_data_dir))
    assert len(re.findall(parser, plan)) == uses
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["clean_students", "load_students", "subject_honor_roll"]
)
def test_partial_window_group_limit_runs_before_shuffle(spark, small_data_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_explain_output(QUERIES[name](spark, small_data_dir)),
    )


def test_clean_grades_avoids_shuffle_when_scale_lookup_is_small(spark, small_data_dir):
    assert "hashpartitioning" not in get_explain_output(
        QUERIES["clean_grades"](spark, small_data_dir)
    )


@pytest.mark.parametrize("name", ["final_dataset", "join_three_way"])
def test_large_inputs_broadcast_only_hot_key_lists(
    spark, as_if_large, small_data_dir, name
):
    plan = get_explain_output(QUERIES[name](spark, small_data_dir))
    broadcast_columns = re.findall(r"BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan)
    assert set(broadcast_columns) == {"_hot_hash"}
    # Counting rows per student must not recompute the join with the scale lookup.
    assert len(re.findall(r"Left keys \[2\]: \[lote", plan)) == 1
