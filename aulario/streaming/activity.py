"""Grading activity per subject and week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aulario.functions.scores import is_out_of_range
from aulario.functions.times import LATE_AFTER_SECONDS, seconds_between
from aulario.records.cleaning import tidy_grades
from aulario.streaming.job import StreamingJob, upsert_updates

_WINDOW_KEYS = ("window_start", "asignatura")


class SubjectWindows(StreamingJob):
    """Counts grades and data quality issues by subject and week of entry (Monday to Sunday).

    Scores are not rescaled. A late row updates the week in which it was entered. State has only one
    row per subject and week, so it can be retained indefinitely. Spark keeps one state store per shuffle
    partition, fixed at the first start, so run this job in a session with few shuffle partitions.
    """

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        score = F.col("parsed_score")
        event_time = F.col("registrado")
        out_of_range = is_out_of_range(score, self.settings.top_score)
        is_late = seconds_between(event_time, F.col("recibido")) > LATE_AFTER_SECONDS
        # Windows align to 1970-01-01, a Thursday, so offset them by four days to start on Monday.
        week = F.window(event_time, "7 days", startTime="4 days")
        weekly_stats_df = (
            tidy_grades(stream_df)
            .withColumn("window_start", week["start"])
            .groupBy(*_WINDOW_KEYS)
            .agg(
                F.count("*").alias("grade_rows"),
                F.count_if(score.isNull()).alias("null_scores"),
                F.count_if(out_of_range).alias("out_of_range"),
                F.avg(F.when(~out_of_range, score)).alias("mean_score"),
                F.count_if(is_late).alias("late_rows"),
            )
        )
        return upsert_updates(weekly_stats_df, self._table("weeks", *_WINDOW_KEYS))

    def read(self) -> DataFrame:
        return self._table("weeks", *_WINDOW_KEYS).read()
