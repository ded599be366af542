"""Test job memory usage, shuffle volume and output size using Spark task metrics."""

from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from aulario.analytics.students import build_report_cards
from aulario.operators import joins
from aulario.schemas import ENROLLMENTS, FINAL_DATASET, GRADES, STUDENTS
from aulario.streaming.activity import SubjectWindows
from aulario.streaming.alerts import FailingGradeNotices, RiskAlerts
from aulario.streaming.replay import replay
from tests.support import assert_rows_equal, configured, create_df, collect_tuples

GRADE_ROWS, STUDENT_ROWS = 30_000, 100


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    spark_context = spark.sparkContext._jsc.sc()
    stages = []
    first_stage_id = spark_context.dagScheduler().nextStageId()
    yield stages
    spark_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, spark_context.dagScheduler().nextStageId()):
        # Spark quickly evicts skipped stages from the status store.
        with suppress(Py4JJavaError):
            stages.append(spark_context.statusStore().lastStageAttempt(stage_id))


def students(spark):
    # The names and email address are synthetic test data.
    contact_exprs = (
        "'Eva' AS nombre",
        "'Paz' AS apellido",
        "'eva@aula.example' AS correo",
        "'' AS fecha_nacimiento",
    )
    return spark.range(STUDENT_ROWS, numPartitions=1).selectExpr(
        "string(id) AS id_alumno", *contact_exprs
    )


def grades(spark):
    """Generate grades where the first 300 rows give every student three failing subjects and the rest pass."""
    return spark.range(GRADE_ROWS, numPartitions=4).selectExpr(
        "id AS fila",
        f"string(id % {STUDENT_ROWS}) AS id_alumno",
        "string(id % 3) AS asignatura",
        "'1' AS periodo",
        "if(id < 300, 2D, 4D) AS nota",
        "'2025' AS anio",
        "timestamp_ntz '2025-03-03' AS registrado",
        "timestamp_ntz '2025-03-04' AS recibido",
    )


def replay_unbuffered(spark, job):
    """Replay ``grades`` and return the job's output, asserting that tasks that buffer in memory write few rows."""
    with stages_run(spark) as stages:
        replay(job, grades(spark), "fila")
    assert (
        sum(stage.outputRecords() for stage in stages if stage.peakExecutionMemory())
        < GRADE_ROWS / 10
    )
    assert sorted((job.folder / "progress/commits").names()) == ["0", "1", "2"]
    return job.read()


def test_notices_are_backfilled_without_sorting_grades(spark, folder):
    notices_df = replay_unbuffered(spark, FailingGradeNotices(folder, students(spark)))
    assert_rows_equal(
        notices_df.select("fila", "route"), [(row_id, "email") for row_id in range(300)]
    )


def test_backfill_includes_min_and_max_order_keys_and_skips_empty_ranges(spark, folder):
    job = FailingGradeNotices(folder, students(spark))
    bounds = [-(2**63), 2**63 - 1]
    replay(
        job,
        grades(spark)
        .where("fila < 2")
        .withColumn("fila", F.lit(bounds)[F.col("fila").cast("int")]),
        "fila",
    )
    assert sorted(collect_tuples(job.read().select("fila"))) == [
        (bound,) for bound in bounds
    ]
    assert sorted((folder / "progress/commits").names()) == ["0", "1"]


def test_alerts_are_backfilled_without_sorting_grades(spark, folder):
    alerts_df = replay_unbuffered(spark, RiskAlerts(folder))
    assert_rows_equal(
        alerts_df.select("id_alumno", "fila"),
        [(str(number), 200 + number) for number in range(STUDENT_ROWS)],
    )


def test_weekly_windows_are_backfilled_without_sorting_grades(spark, folder):
    weekly_df = replay_unbuffered(spark, SubjectWindows(folder))
    assert_rows_equal(
        weekly_df.select("asignatura", "grade_rows", "mean_score"),
        [(subject, 10_000, 3.98) for subject in "012"],
    )


def test_key_filter_split_is_exact_under_hash_collisions(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 1)
    matched_rows = [(str(number),) for number in range(40)]
    unmatched_rows = [(None,), *((str(n),) for n in range(40, 200))]
    key_filter = joins.KeyFilter(
        create_df(spark, "word string", [*matched_rows, (None,), ("absent",)])
    )
    matched_df, unmatched_df = key_filter.split(
        create_df(spark, "word string", (matched_rows + unmatched_rows) * 5)
    )
    assert_rows_equal(matched_df, matched_rows * 5)
    assert_rows_equal(unmatched_df, unmatched_rows * 5)


def test_report_cards_scan_without_buffering_and_split_hot_key_across_tasks(spark):
    skewed_df = grades(spark).withColumn("id_alumno", F.when(F.col("fila") >= 0, "7"))
    with configured(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    ), stages_run(spark) as stages:
        report_cards = sorted(
            collect_tuples(build_report_cards(students(spark), skewed_df))
        )
    assert report_cards == [
        ("7", "2025", subject, 3.98, None, None, None, 3.98, True) for subject in "012"
    ]
    assert [
        stage.peakExecutionMemory()
        for stage in stages
        if stage.inputRecords() == GRADE_ROWS
    ] == [0]
    (aggregation_stage,) = (
        stage for stage in stages if stage.shuffleReadRecords() == GRADE_ROWS
    )
    assert aggregation_stage.shuffleWriteRecords() > len(report_cards)
