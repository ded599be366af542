"""Incremental loads must be idempotent and independent of how the input is batched."""

import pytest
from pyspark.sql import functions as F

from aulario.analytics import reach
from aulario.incremental.grades import CurrentScores
from aulario.incremental.repair import GradeBook, find_faulty_deliveries
from aulario.incremental.roster import StudentTable
from aulario.records.cleaning import clean_grades
from aulario.records.landed import Records
from aulario.records.results import CLASS_COLUMN, grade_summary, with_performance_class
from aulario.schemas import GRADES
from aulario.sinks.tables import MAX_PUSHDOWN_VALUES, StoredTable
from aulario.storage import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_tuples,
)


def test_current_scores_are_independent_of_batching(spark, odd_dir, folder):
    grades_df = Records(spark, odd_dir).grades
    for batch_id in (2, 0, 2, 1):
        CurrentScores(folder).apply(
            grades_df.where(F.pmod("fila", 3) == batch_id), batch_id
        )
    assert_matches_sql(CurrentScores(folder).read(), odd_dir, "grade_corrections_merge")


@pytest.mark.parametrize("years", [1, MAX_PUSHDOWN_VALUES + 1])
def test_upsert_matches_null_and_blank_keys_below_and_above_pushdown_limit(
    spark, folder, years
):
    ddl = "id_alumno string, anio string, periodo string, asignatura string, nota double, fila bigint"
    keys = [
        (student_id, year, None, "")
        for student_id in (None, "", "S1")
        for year in (None, "", *map(str, range(years)))
    ]
    table = CurrentScores(folder)
    for batch_id, num_copies in enumerate((1, 0, 2)):
        grades_df = create_df(
            spark, ddl, [(*key, float(batch_id), batch_id) for key in keys] * num_copies
        )
        table.apply(
            grades_df.withColumn("registrado", F.lit(None).cast("timestamp_ntz")),
            batch_id,
        )
    assert_rows_equal(table.read(), [(*key, 2.0, 2, 3) for key in keys])


def test_roster_upsert_is_idempotent(spark, odd_dir, folder):
    records = Records(spark, odd_dir)
    table = StudentTable(folder)
    table.load(records.students.where("fila < 500"))
    table.apply(records.roster_rows.where("fila >= 500"))
    first_result_df = table.read()
    table.apply(records.roster_rows.where("fila >= 500"))
    assert_rows_equal(table.read().drop("action"), first_result_df.drop("action"))


def test_incrementally_appended_sketches_match_full_load(spark, odd_dir, folder):
    grades_df = Records(spark, odd_dir).tidy_grades
    sketch_table = StoredTable(folder)
    for batch_id in range(2):
        sketch_table.append(
            reach.build_monthly_sketches(grades_df.where(F.pmod("fila", 2) == batch_id))
        )
    full_load_df = reach.students_to_date(reach.build_monthly_sketches(grades_df))
    assert_rows_equal(reach.students_to_date(sketch_table.read()), full_load_df)


def test_repair_keeps_results_consistent_with_grades_and_is_idempotent(
    spark, odd_dir, folder
):
    records = Records(spark, odd_dir)
    grade_book = GradeBook(folder)
    duplicates_df = (
        records.raw(GRADES)
        .where("lote % 2 = 0")
        .withColumns({n: F.col(n) + 10**6 for n in ("fila", "lote")})
    )
    landed_df = materialize(records.raw(GRADES).union(duplicates_df))
    grade_book.load(clean_grades(landed_df))
    faults_df = find_faulty_deliveries(landed_df)
    assert (
        grade_book.repair(faults_df).agg(F.sum("deleted_rows")).first()[0]
        == duplicates_df.count()
    )
    assert_rows_equal(
        grade_book.results.read(),
        with_performance_class(grade_summary(grade_book.grades.read())),
    )
    files_before = grade_book.grades.folder.names(), grade_book.results.folder.names()
    assert (
        grade_book.repair(faults_df).isEmpty()
        and (grade_book.grades.folder.names(), grade_book.results.folder.names())
        == files_before
    )
