"""Tests for reports on edge cases that the standard test tables don't cover."""

from datetime import date

import pytest

from aulario.analytics import enrollment, subjects
from aulario.monitoring import health
from aulario.records import queries
from tests.odd_tables import write_tables
from tests.support import assert_rows_equal, create_df, collect_tuples

GRADES_SCHEMA = "id_alumno string, anio string, asignatura string, nota double"


def create_grades_and_students(spark, rows):
    grades_df = create_df(
        spark,
        GRADES_SCHEMA,
        [(f"S{student}", "2025", subject, score) for student, subject, score in rows],
    )
    return grades_df.select("id_alumno").distinct(), grades_df


def test_rescale_modes_support_table_wide_scaling_and_normalize_negative_zero(
    spark, tmp_path
):
    rows = [
        {"fila": row_id, "lote": row_id, "nota": score}
        for row_id, score in enumerate(["-0.0", "4", "85"])
    ]
    modes_df = queries.rescale_modes(
        spark, write_tables(tmp_path, {"calificaciones": rows})
    )
    assert repr(sorted(collect_tuples(modes_df))) == repr(
        [(0, 0.0, 0.0, 0.0, 0.0), (1, 4.0, 0.2, 4.0, 0.2), (2, 85.0, 4.2, 5.0, 4.2)]
    )


def test_correlation_is_null_for_equal_means_from_different_scores(spark):
    same_mean_scores = [[0.3], [0.1, 0.5], [0.2, 0.3, 0.4], [0.3] * 7]
    constant_rows = [
        (student, "A", score)
        for student in range(10)
        for score in same_mean_scores[student % 4]
    ]
    varying_rows = [
        (student, subject, student / 2) for student in range(10) for subject in "BC"
    ]
    small_sample_rows = [(student, "D", student / 2) for student in range(9)]
    assert_rows_equal(
        subjects.compute_subject_correlations(
            *create_grades_and_students(
                spark, constant_rows + varying_rows + small_sample_rows
            )
        ),
        [("A", "B", 10, None), ("A", "C", 10, None), ("B", "C", 10, 1.0)],
    )


@pytest.mark.parametrize(
    ("cases", "together", "found"), [(4, 4, 0), (5, 5, 1), (700, 7, 1), (701, 7, 0)]
)
def test_failed_subject_sets_require_five_cases_and_one_percent_support(
    spark, cases, together, found
):
    rows = [(student, "A", 2.9) for student in range(cases)]
    rows += [(student, "B", 1.0) for student in range(together)]
    itemsets_df = subjects.mine_failed_subject_sets(
        *create_grades_and_students(spark, rows)
    )
    assert (
        collect_tuples(itemsets_df) == [("A|B", 2, together, together / cases)] * found
    )


def test_t_statistic_is_null_for_shifts_with_zero_variance(spark):
    _, grades_df = create_grades_and_students(
        spark, [(1, "A", 0.1)] * 3 + [(2, "A", 0.7)] * 7
    )
    ddl = "fila int, id_alumno string, anio string, estado string, jornada string"
    enrollments_df = create_df(
        spark, ddl, [(1, "S1", "2025", "", "M"), (2, "S2", "2025", "", "T")]
    )
    assert collect_tuples(enrollment.shift_comparison(grades_df, enrollments_df)) == [
        ("A", 3, 7, 0.1, 0.7, None)
    ]


def test_duration_model_predicts_mean_when_input_sizes_are_equal(spark):
    size_ddl = "source_csv_rows bigint, source_json_rows bigint, source_xml_rows bigint"
    runs = [
        (run_id, "OK", seconds, 1, 2, 4)
        for run_id, seconds in zip("abc", (1.0, 1.0, 7.0))
    ]
    monitor_df = create_df(
        spark, f"run_id string, status string, duration_s double, {size_ddl}", runs
    )
    actual_df = health.fit_duration_model(monitor_df).select("expected_s", "slow")
    assert_rows_equal(actual_df, [(3.0, False), (3.0, False), (3.0, True)])


def test_missed_days_include_all_days_after_last_run_of_an_installation(spark):
    runs = [
        ("1", "quiet", "OK", "2025-10-01T03:00:00"),
        ("2", "other", "OK", "2025-10-04T03:00:00"),
    ]
    monitor_df = create_df(
        spark, "run_id string, log_path string, status string, start_ts string", runs
    )
    assert collect_tuples(health.missed_days(monitor_df)) == [
        ("quiet", date(2025, 10, 2), date(2025, 10, 4), 3, 0)
    ]
