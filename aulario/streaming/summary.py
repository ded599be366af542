"""Per-student metrics, updated incrementally while deliveries are still arriving."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aulario.functions.scores import looks_like_percent
from aulario.operators.joins import lookup_join
from aulario.records import results
from aulario.records.cleaning import delivery_ceiling, normalize_score, tidy_grades
from aulario.settings import DEFAULTS, Settings
from aulario.storage import Folder, materialize
from aulario.streaming.job import StreamingJob, for_each_batch


class LiveStudentSummary(StreamingJob):
    """Merges each batch of grades into stored counts per student and score.

    A delivery's scale is inferred from all its rows, so a later row can invalidate earlier counts.
    Only that delivery is then reprocessed: its old scores are retracted and the rescaled ones are
    added. Scores have low cardinality, so a hot key needs no more count rows than any other.

    Each batch writes its scores, deliveries and counts in that order, each exactly once, so a replay
    resumes from the first missing write.
    """

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self._scores = self._table("scores", sorted_by="lote")
        self._deliveries = self._table("deliveries", "lote")
        self._counts = self._table("score_counts", "id_alumno", "nota")

    def read(self) -> DataFrame:
        counts = self._counts.read().where(F.col("times") > 0)
        totals_df = counts.groupBy("id_alumno").agg(
            *results.weighted_grade_totals(self.settings.pass_mark, "times")
        )
        return results.with_performance_class(results.with_mean(totals_df)).select(
            "id_alumno", *results.RESULT_COLUMNS
        )

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        scores_df = tidy_grades(stream_df).select(
            "fila", "lote", "id_alumno", "parsed_score"
        )
        return for_each_batch(scores_df, self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scores_df = self._scores.append(batch_df, batch_id)
        deliveries_df = self._deliveries.upsert(
            self._updated_deliveries(scores_df), batch_id
        )
        # Count new rows on the previous scale first. If it changed, rescale them with the rest of the delivery.
        deltas_df = self._changes(scores_df, deliveries_df, earlier_ceiling=1)
        scale_changes_df = deliveries_df.where(
            self._is_percent("earlier_ceiling") != self._is_percent("scale_ceiling")
        )
        if not scale_changes_df.isEmpty():
            stored_scores_df = self._scores.read().where(
                self._scores.near(scale_changes_df)
            )
            deltas_df = deltas_df.union(
                self._changes(
                    stored_scores_df,
                    scale_changes_df,
                    earlier_ceiling=-1,
                    scale_ceiling=1,
                )
            )
        self._counts.merge(deltas_df, _sum_score_counts, batch_id)

    def _updated_deliveries(self, scores_df: DataFrame) -> DataFrame:
        """Return the batch's deliveries with their updated and previous ceilings (equal for new deliveries)."""
        incoming_df = scores_df.groupBy("lote").agg(delivery_ceiling())
        if not self._deliveries.exists():
            return incoming_df.withColumn("earlier_ceiling", F.col("scale_ceiling"))
        incoming_df = materialize(incoming_df)
        previous_df = self._deliveries.read_keys(incoming_df).select(
            "lote", F.col("scale_ceiling").alias("before")
        )
        return incoming_df.join(previous_df, "lote", "left").select(
            "lote",
            F.greatest("scale_ceiling", "before").alias("scale_ceiling"),
            F.coalesce("before", "scale_ceiling").alias("earlier_ceiling"),
        )

    def _is_percent(self, ceiling_col: str) -> Column:
        if self.settings.scale_mode != "auto":
            return F.lit(self.settings.scale_mode == "percent")
        return looks_like_percent(F.col(ceiling_col), self.settings.top_score)

    def _changes(
        self, scores_df: DataFrame, deliveries_df: DataFrame, **delta_by_ceiling: int
    ) -> DataFrame:
        """Normalize the deliveries' scores using each named ceiling column and attach its count delta."""
        score_deltas = (
            F.struct(
                normalize_score(
                    self._is_percent(ceiling_col), self.settings.top_score
                ).alias("nota"),
                F.lit(delta).alias("times"),
            )
            for ceiling_col, delta in delta_by_ceiling.items()
        )
        joined_df = lookup_join(scores_df, deliveries_df, ["lote"], split_by="fila")
        return joined_df.select("id_alumno", F.inline(F.array(*score_deltas)))


def _sum_score_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("id_alumno", "nota").agg(F.sum("times").alias("times"))
