"""Streaming results must not depend on arrival order, micro-batch boundaries or failures between writes."""

import pytest
from aulario.schemas import GRADES, LOG, STUDENTS
from aulario.sources.landed import read_table
from aulario.streaming.activity import SubjectWindows
from aulario.streaming.alerts import FailingGradeNotices, RiskAlerts
from aulario.streaming.intake import GradeFileLoader, RosterDeduplicator
from aulario.streaming.replay import replay
from aulario.streaming.runs import ExportMatcher, LiveMonitor
from aulario.streaming.summary import LiveStudentSummary
from tests.brute_force import read_files
from tests.support import assert_rows_equal, create_df

JOBS = {
    "stream_roster_dedup": (RosterDeduplicator, STUDENTS),
    "stream_student_summary": (LiveStudentSummary, GRADES),
    "stream_subject_windows": (SubjectWindows, GRADES),
    "stream_failing_grade_notices": (FailingGradeNotices, GRADES),
    "stream_risk_alerts": (RiskAlerts, GRADES),
    "stream_monitor_upsert": (LiveMonitor, LOG),
    "stream_run_export_match": (ExportMatcher, LOG),
}


def write_to_inbox(df, folder):
    """Append ``df`` to the inbox directory under ``folder`` and return a streaming DataFrame that reads it."""
    inbox_path = (folder / "inbox").path
    df.write.mode("append").parquet(inbox_path)
    return df.sparkSession.readStream.schema(df.schema).parquet(inbox_path)


def test_summary_updates_each_time_new_rows_change_delivery_scale(spark, folder):
    job = LiveStudentSummary(folder)
    ddl = "fila bigint, lote bigint, id_alumno string, asignatura string, nota string"
    steps = [
        ([(1, 1, "S1", "A", "4"), (2, 2, "S1", "A", "3")], (3.5, 3.0, 4.0, 2)),
        ([(3, 1, "S2", "A", "80")], (1.6, 0.2, 3.0, 1)),
        ([(4, 1, "S3", "A", None)], (3.5, 3.0, 4.0, 2)),
    ]
    for rows, expected in steps:
        job.catch_up(write_to_inbox(create_df(spark, ddl, rows), folder))
        summary = job.read().where("id_alumno = 'S1'").first()
        assert (
            summary.promedio_general,
            summary.nota_minima,
            summary.nota_maxima,
            summary.aprobadas,
        ) == expected


def test_rejected_files_and_unparseable_lines_are_quarantined(spark, odd_dir, folder):
    loader = GradeFileLoader(folder / "files")
    monitor = LiveMonitor(folder / "log")
    replay(
        loader,
        read_table(spark, odd_dir, "archivos_calificaciones"),
        "archivo_id",
        batches=2,
    )
    parsed_files = read_files(odd_dir, GRADES)
    expected = [
        (file["archivo_id"], result.verdict)
        for file, result in parsed_files
        if result.verdict != "ok"
    ]
    assert_rows_equal(
        loader.rejected_files().dropna().select("archivo_id", "verdict"), expected
    )
    replay(monitor, read_table(spark, odd_dir, LOG), "linea_id", batches=2)
    assert monitor.unreadable.read().count() == 6


def test_uses_rocksdb_state_store_without_modifying_caller_session(
    spark, odd_dir, folder
):
    RosterDeduplicator(folder).catch_up(
        write_to_inbox(read_table(spark, odd_dir, STUDENTS), folder)
    )
    assert "RocksDBStateStoreProvider" in (folder / "progress/offsets").read_text("0")
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
