"""Incremental loads of landed data: an initial load of earlier rows, followed by a merge of the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.incremental import roster
from aulario.incremental.documents import DocumentCollection
from aulario.incremental.grades import (
    CurrentScores,
    StudentSummary,
    split_into_yearly_batches,
)
from aulario.incremental.repair import GradeBook, find_faulty_deliveries
from aulario.records.landed import Records
from aulario.records.results import find_changed_results
from aulario.schemas import GRADES
from aulario.sinks.tables import StoredTable
from aulario.sources.landed import received_before
from aulario.storage import create_scratch_folder

# Arrival date cutoffs for each query's initial load.
ROSTER_CUTOFF = "2024-01-01"
CORRECTIONS_CUTOFF = "2025-01-01"
RESULTS_CUTOFF = "2025-07-01"


def roster_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the students received before the cutoff, upsert the later roster rows, and return the table."""
    table = roster.StudentTable(create_scratch_folder(spark, "students"))
    table.load(Records(spark, data_dir, cutoff=ROSTER_CUTOFF).students)
    table.apply(
        Records(spark, data_dir).roster_rows.where(~received_before(ROSTER_CUTOFF))
    )
    return table.read()


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each student's grade level, email and school."""
    history = roster.build_roster_history(Records(spark, data_dir).roster_rows)
    return StoredTable(create_scratch_folder(spark, "history")).replace(history)


def grade_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge grades in two batches and return the latest score per student, year, term and subject."""
    grades = Records(spark, data_dir).grades
    is_before_cutoff = received_before(CORRECTIONS_CUTOFF)
    table = CurrentScores(create_scratch_folder(spark, "scores"))
    table.apply(grades.where(is_before_cutoff), "earlier")
    table.apply(grades.where(~is_before_cutoff), "later")
    return table.read()


def grade_delivery_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate deliveries, reprocess incorrectly scaled ones, and return the affected results."""
    records = Records(spark, data_dir)
    grade_book = GradeBook(create_scratch_folder(spark, "grade-book"))
    grade_book.load(records.grades)
    return grade_book.repair(find_faulty_deliveries(records.raw(GRADES)))


def incremental_student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build grade metrics per student ID from yearly batches, replaying the last batch once."""
    records = Records(spark, data_dir)
    summary = StudentSummary(create_scratch_folder(spark, "summary"))
    # If there are no grades, apply one empty batch so that the table is still created.
    batches = list(split_into_yearly_batches(records.tidy_grades).items()) or [
        (0, records.grades)
    ]
    for year, grades in [*batches, batches[-1]]:
        summary.apply(grades, year)
    return summary.read()


def student_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students who are new or whose results have changed since an earlier run."""
    previous = Records(spark, data_dir, cutoff=RESULTS_CUTOFF)
    current = Records(spark, data_dir)
    return find_changed_results(previous.results, current.results)
