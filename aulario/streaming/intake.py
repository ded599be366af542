"""Streaming ingestion of rosters and grade files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aulario.records.cleaning import clean_grades, normalize_students
from aulario.sources import grade_json, verdicts
from aulario.streaming.job import StreamingJob, upsert_updates


class GradeFileLoader(StreamingJob):
    """Appends the cleaned grades from each incoming JSON file to a table, exactly once.

    The grading scale is determined per file, so the job is stateless and needs no shuffle. File verdicts
    are committed together with their grades.
    """

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        cleaned_df = clean_grades(
            grade_json.expand(grade_json.parse(stream_df)), self.settings
        )
        return cleaned_df.writeStream.format("parquet").option(
            "path", (self.folder / "grades").path
        )

    def _stored(self) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / "grades").path)

    def read(self) -> DataFrame:
        return verdicts.select_record_rows(self._stored())

    def rejected_files(self) -> DataFrame:
        """Return the rejected files with their rejection reasons."""
        return verdicts.select_file_rows(self._stored()).where(~verdicts.is_usable())


class RosterDeduplicator(StreamingJob):
    """Keeps each student's first row by ``fila``, regardless of arrival order, with a ``times_seen`` count."""

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        normalized_df = normalize_students(stream_df, self.settings)
        fields = F.struct(*normalized_df.drop("id_alumno").columns)
        students_df = (
            normalized_df.groupBy("id_alumno")
            .agg(
                F.min_by(fields, "fila").alias("first"),
                F.count("*").alias("times_seen"),
            )
            .select("id_alumno", "first.*", "times_seen")
        )
        return upsert_updates(students_df, self._table("students", "id_alumno"))

    def read(self) -> DataFrame:
        return self._table("students", "id_alumno").read()
