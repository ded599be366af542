"""Failing-grade notices and alerts. These can't wait for a full delivery, so the scale isn't auto-detected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aulario.functions.text import is_email, all_non_empty
from aulario.operators.columns import union_all, filter_without_pushdown
from aulario.operators.joins import salted_join
from aulario.operators.keyed import top_n_per_key
from aulario.records.cleaning import normalize_score, tidy_grades
from aulario.schemas import COURSE, STUDENT_YEAR
from aulario.settings import DEFAULTS, Settings
from aulario.storage import Folder, materialize
from aulario.streaming.job import StreamingJob, for_each_batch

# Number of distinct subjects a student must fail in one year to trigger an alert.
FAILED_SUBJECTS_THRESHOLD = 3


def _filter_failing_grades(stream_df: DataFrame, settings: Settings) -> DataFrame:
    score = normalize_score(settings.scale_mode == "percent", settings.top_score)
    grades_df = tidy_grades(stream_df).withColumn("nota", score)
    return filter_without_pushdown(grades_df, F.col("nota") < settings.pass_mark)


class FailingGradeNotices(StreamingJob):
    """Appends one notice per failing grade, with the student's contact details and notification ``route``.

    The cleaned roster is static for the job's lifetime, so it is materialized once for all batches.
    """

    def __init__(
        self, folder: Folder, students: DataFrame, settings: Settings = DEFAULTS
    ):
        super().__init__(folder, settings)
        self._contacts = materialize(
            students.select("id_alumno", "nombre", "apellido", "correo")
        )
        self._notices = self._table("notices")

    def read(self) -> DataFrame:
        return self._notices.read()

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        columns = ("fila", "id_alumno", "asignatura", "periodo", "nota")
        return for_each_batch(
            _filter_failing_grades(stream_df, self.settings).select(*columns),
            self._apply,
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        email = F.col("correo")
        route = (
            F.when(email.isNull(), "unknown_student")
            .when(is_email(email), "email")
            .otherwise("no_email")
        )
        failures_df = materialize(batch_df)
        enriched_df = salted_join(
            failures_df, self._contacts, ["id_alumno"], "left", split_left_by="fila"
        )
        notices_df = enriched_df.select(
            *failures_df.columns, "nombre", "apellido", email, route.alias("route")
        )
        self._notices.append(notices_df, batch_id)


class RiskAlerts(StreamingJob):
    """Appends one alert per student and year, on the first failing grade in a third distinct subject.

    Grades must arrive in ``fila`` order. Each batch is deduplicated to the first failure per subject, and
    at most three subjects are stored per student and year, so a hot key costs no more than any other.
    """

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self._failures = self._table("failures", *COURSE)
        self._alerts = self._table("alerts")

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        failures_df = filter_without_pushdown(
            _filter_failing_grades(stream_df, self.settings), all_non_empty(*COURSE)
        )
        return for_each_batch(
            failures_df.select(*COURSE, "fila", "recibido"), self._apply
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_failures_df = self._failures.upsert(self._newly_failed(batch_df), batch_id)
        alerts_df = new_failures_df.where(F.col("place") == FAILED_SUBJECTS_THRESHOLD)
        self._alerts.append(
            alerts_df.select(*STUDENT_YEAR, "fila", "asignatura", "recibido"), batch_id
        )

    def _newly_failed(self, failures_df: DataFrame) -> DataFrame:
        """Return newly failed subjects, ranked (``place``) per student and year up to the alert threshold."""
        first_failures_df = _first_failure_per_course(
            failures_df.withColumn("is_new", F.lit(True))
        )
        if self._failures.exists():
            first_failures_df = materialize(first_failures_df)
            candidates_df = self._failures.read().where(
                self._failures.near(first_failures_df)
            )
            previous_failures_df = candidates_df.join(
                first_failures_df, list(STUDENT_YEAR), "semi"
            )
            first_failures_df = _first_failure_per_course(
                union_all([first_failures_df, previous_failures_df])
            )
        ranked_df = top_n_per_key(
            first_failures_df,
            STUDENT_YEAR,
            ["fila"],
            FAILED_SUBJECTS_THRESHOLD,
            "place",
        )
        return ranked_df.where("is_new").drop("is_new")


def _first_failure_per_course(failures_df: DataFrame) -> DataFrame:
    return failures_df.groupBy(*COURSE).agg(
        *(F.min_by(name, "fila").alias(name) for name in ("fila", "recibido", "is_new"))
    )
