"""Grade tables that merge batches incrementally and produce the same result as a full load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.operators.joins import lookup_join
from aulario.records import results
from aulario.records.cleaning import delivery_ceiling, detect_rescale, normalize_score
from aulario.settings import DEFAULTS, PASS_MARK, Settings
from aulario.sinks.tables import PeriodTable, StoredTable
from aulario.storage import Folder, materialize

SCORE_KEY = ("id_alumno", "anio", "periodo", "asignatura")


class CurrentScores:
    """The most recently entered score for each student, year, term and subject."""

    def __init__(self, folder: Folder):
        self._table = PeriodTable(folder, SCORE_KEY, period="anio")

    def read(self) -> DataFrame:
        """Return each current score with its ``fila`` and the number of ``versions`` seen for its key."""
        return self._table.read().select(*SCORE_KEY, "nota", "fila", "versions")

    def apply(self, grades: DataFrame, batch_id: str | int) -> None:
        """Idempotently merge a batch of clean grades. Late-arriving grades never overwrite newer ones."""
        rows = grades.where(F.col("nota").isNotNull()).select(
            *SCORE_KEY, "registrado", "fila", "nota", F.lit(1).alias("versions")
        )
        self._table.merge(rows, _get_latest_scores, batch_id)


def _get_latest_scores(rows: DataFrame) -> DataFrame:
    # Nulls sort first in structs, so a grade without an entry timestamp is treated as the earliest.
    latest_score = F.max(F.struct("registrado", "fila", "nota")).alias("winner")
    # Group in the table's sort order so that the aggregation and the write share one sort.
    grouped = rows.groupBy("anio", "id_alumno", "periodo", "asignatura")
    merged = grouped.agg(latest_score, F.sum("versions").alias("versions"))
    return merged.select(*SCORE_KEY, "winner.*", "versions")


class StudentSummary:
    """Grade metrics per student ID. Exact totals are stored, so means never drift between batches."""

    def __init__(self, folder: Folder, pass_mark: float = PASS_MARK):
        self._table = StoredTable(folder, ["id_alumno"])
        self._pass_mark = pass_mark

    def read(self) -> DataFrame:
        summary = results.with_performance_class(results.with_mean(self._table.read()))
        return summary.select("id_alumno", *results.RESULT_COLUMNS, "last_batch")

    def apply(self, grades: DataFrame, batch_id: int) -> None:
        """Idempotently merge a batch of clean grades from complete deliveries into the totals."""
        totals = grades.groupBy("id_alumno").agg(
            *results.grade_totals(self._pass_mark), F.lit(batch_id).alias("last_batch")
        )
        self._table.merge(totals, _merge_totals, batch_id)


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("id_alumno").agg(
        *results.merged_totals(), F.max("last_batch").alias("last_batch")
    )


def split_into_yearly_batches(
    tidy_grades: DataFrame, settings: Settings = DEFAULTS
) -> dict[int, DataFrame]:
    """Split clean IDs and scores into batches by the year their delivery completed, in ascending order."""
    delivery_stats = tidy_grades.groupBy("lote").agg(
        delivery_ceiling(),
        F.year(F.max("recibido")).alias("batch"),
        F.count("*").alias("rows"),
    )
    with_delivery_stats = lookup_join(
        tidy_grades, delivery_stats, ["lote"], split_by="fila", counted_in="rows"
    )
    with_rescale_flag = detect_rescale(with_delivery_stats, settings)
    score = normalize_score(F.col("rescaled"), settings.top_score).alias("nota")
    grades = materialize(
        with_rescale_flag.select("id_alumno", score, "batch"), partition_by="batch"
    )
    years = sorted(row.batch for row in grades.select("batch").distinct().collect())
    return {year: grades.where(F.col("batch") == year) for year in years}
