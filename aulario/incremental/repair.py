"""Repair of stored grades and results affected by duplicate or incorrectly scaled deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.operators.joins import lookup_join, salted_join
from aulario.quality.grades import audit_scale_decisions
from aulario.records import results
from aulario.records.cleaning import normalize_score, tidy_grades
from aulario.schemas import GRADE_COLUMNS
from aulario.settings import DEFAULTS, Settings
from aulario.sinks.tables import StoredTable
from aulario.storage import Folder, materialize

# Ingestion metadata, which differs between a duplicate delivery and its original.
_INGESTION_COLUMNS = ("fila", "lote", "recibido")


def find_faulty_deliveries(
    landed_grades: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each faulty ``lote`` and its ``fault``: ``copy`` (duplicate), or ``crushed`` or ``clamped`` (wrong scale).

    A delivery's checksum is the sum of its rows' 120-bit digests. It is order-independent, counts repeated
    rows, and is partially aggregated before the shuffle, in the same pass as the scale audit.
    """
    fields = F.array(
        *(
            F.col(column).cast("string")
            for column in landed_grades.drop(*_INGESTION_COLUMNS).columns
        )
    )
    hashed_grades = tidy_grades(
        landed_grades.withColumn("digest", F.sha2(F.to_json(fields), 256))
    )
    digest_parts = (
        F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(28,0)")
        for start in (1, 16)
    )
    checksum = F.struct(*map(F.sum, digest_parts)).alias("content")
    deliveries = materialize(
        audit_scale_decisions(hashed_grades, settings, checksum).select(
            "lote", "content", "finding"
        )
    )
    originals = deliveries.groupBy("content").agg(F.min("lote").alias("original"))
    fault = F.when(F.col("lote") > F.col("original"), "copy").otherwise(
        F.col("finding")
    )
    return (
        salted_join(deliveries, originals, ["content"], split_left_by="lote")
        .select("lote", fault.alias("fault"))
        .where(F.col("fault") != "none")
    )


class GradeBook:
    """Stored tables of clean grades, including their original parsed scores, and results per student ID."""

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        self.grades = StoredTable(folder / "grades")
        self.results = StoredTable(folder / "results", ["id_alumno"])
        self._settings = settings

    def load(self, grades: DataFrame) -> None:
        """Overwrite the grades and results tables."""
        stored_grades = self.grades.replace(
            grades.select(*GRADE_COLUMNS, "parsed_score")
        )
        self.results.replace(
            results.with_performance_class(
                results.grade_summary(stored_grades, pass_mark=self._settings.pass_mark)
            )
        )

    def repair(self, faulty_deliveries: DataFrame) -> DataFrame:
        """Delete or rescale the deliveries from ``find_faulty_deliveries``, and report on each affected ID.

        Results are updated before the grades are overwritten, so retrying an interrupted repair detects
        the same changes again. Nothing is written if no rows are affected.
        """
        fault = F.col("fault")
        stored_grades = self.grades.read()
        is_duplicate = fault.eqNullSafe("copy")
        corrected_score = normalize_score(fault == "clamped", self._settings.top_score)
        with_repairs = lookup_join(
            stored_grades, faulty_deliveries, ["lote"], "left", split_by="fila"
        ).withColumn(
            "repaired",
            F.when(fault.isNull(), F.col("nota")).when(~is_duplicate, corrected_score),
        )
        affected_students = materialize(
            with_repairs.groupBy("id_alumno")
            .agg(
                F.count_if(is_duplicate).alias("deleted_rows"),
                F.count_if(F.col("repaired") != F.col("nota")).alias("changed_scores"),
                *results.grade_totals(self._settings.pass_mark, "repaired"),
            )
            .where(F.col("deleted_rows") + F.col("changed_scores") > 0)
            .withColumn(
                "asignaturas_cursadas",
                F.col("asignaturas_cursadas") - F.col("deleted_rows"),
            )
        )
        previous_results = self.results.read()
        if not affected_students.isEmpty():
            self.results.upsert(
                results.with_performance_class(
                    results.with_mean(affected_students)
                ).select(*previous_results.columns)
            )
            repaired_grades = with_repairs.where(~is_duplicate).withColumn(
                "nota", F.col("repaired")
            )
            self.grades.replace(repaired_grades.select(*stored_grades.columns))
        old_metrics, new_metrics = (
            df.select("id_alumno", "promedio_general", results.CLASS_COLUMN).toDF(
                "id_alumno", *aliases
            )
            for df, aliases in (
                (previous_results, ("old_mean", "old_class")),
                (self.results.read(), ("new_mean", "new_class")),
            )
        )
        return (
            affected_students.join(old_metrics, "id_alumno")
            .join(new_metrics, "id_alumno")
            .select(
                "id_alumno",
                "deleted_rows",
                "changed_scores",
                "old_mean",
                "new_mean",
                "old_class",
                "new_class",
            )
        )
