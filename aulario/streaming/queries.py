"""Queries that backfill each streaming job from a full landed table, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.functions.scores import exact_average
from aulario.records.landed import Records
from aulario.schemas import GRADES, LOG, STUDENT_COLUMNS, STUDENTS
from aulario.settings import PASS_MARK
from aulario.sources.deliveries import InputFolders
from aulario.sources.landed import read_table
from aulario.storage import create_scratch_folder
from aulario.streaming.activity import SubjectWindows
from aulario.streaming.alerts import FailingGradeNotices, RiskAlerts
from aulario.streaming.intake import GradeFileLoader, RosterDeduplicator
from aulario.streaming.job import StreamingJob
from aulario.streaming.replay import replay
from aulario.streaming.runs import ExportMatcher, LiveMonitor
from aulario.streaming.summary import LiveStudentSummary


def _replay_grades(job: StreamingJob, data_dir: str) -> DataFrame:
    # Drop the teachers' remarks: no job reads them, and they make up most of the table's size.
    replay(
        job, read_table(job.folder.spark, data_dir, GRADES).drop("observacion"), "fila"
    )
    return job.read()


def _replay_log(job: StreamingJob, data_dir: str) -> DataFrame:
    replay(job, read_table(job.folder.spark, data_dir, LOG), "linea_id")
    return job.read()


def stream_grade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest grade files as a stream, then aggregate the stored grades by file and subject."""
    job = GradeFileLoader(create_scratch_folder(spark, "grade-files"))
    replay(job, InputFolders.landed(data_dir).files(spark, GRADES), "archivo_id")
    return (
        job.read()
        .groupBy("archivo_id", "asignatura")
        .agg(
            F.count("*").alias("grade_rows"),
            F.count("nota").alias("scores"),
            F.count_if(F.col("nota") >= PASS_MARK).alias("passed"),
            exact_average().alias("mean_score"),
        )
    )


def stream_roster_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed roster rows into a clean student table with an occurrence count per id."""
    job = RosterDeduplicator(create_scratch_folder(spark, "roster"))
    replay(job, read_table(spark, data_dir, STUDENTS), "fila")
    return job.read().select(*STUDENT_COLUMNS, "times_seen")


def stream_student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the mean, counts and performance class per student id from streamed grades."""
    return _replay_grades(
        LiveStudentSummary(create_scratch_folder(spark, "summary")), data_dir
    )


def stream_subject_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate grading activity and score quality by subject and week of entry, including late rows."""
    return _replay_grades(
        SubjectWindows(create_scratch_folder(spark, "weeks")), data_dir
    )


def stream_failing_grade_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notice with the student's contact details for each failing grade as it arrives."""
    job = FailingGradeNotices(
        create_scratch_folder(spark, "notices"), Records(spark, data_dir).students
    )
    return _replay_grades(job, data_dir)


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per student and year when the student fails a third distinct subject."""
    return _replay_grades(RiskAlerts(create_scratch_folder(spark, "alerts")), data_dir)


def stream_monitor_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state of each run from the log into a monitoring table."""
    return _replay_log(LiveMonitor(create_scratch_folder(spark, "monitor")), data_dir)


def stream_run_export_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each successful run to the export that followed it in the log, or null if there is none."""
    return _replay_log(ExportMatcher(create_scratch_folder(spark, "exports")), data_dir)
