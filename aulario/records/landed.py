"""Raw and cleaned views of the landed roster, grade and enrollment tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aulario.records import cleaning
from aulario.records.results import student_results
from aulario.schemas import ENROLLMENTS, GRADES, STUDENT_COLUMNS, STUDENTS
from aulario.settings import DEFAULTS, Settings
from aulario.sources.landed import read_table, received_before


@dataclass(frozen=True)
class Records:
    """School records in a data directory. Each table is loaded lazily on first access.

    If ``cutoff`` is set, the tables are a point-in-time view as of that UTC date or timestamp.
    """

    spark: SparkSession
    data_dir: str
    settings: Settings = DEFAULTS
    cutoff: str | None = None

    def raw(self, source: str) -> DataFrame:
        """Read the raw landed rows of ``source``, filtered by ``cutoff`` if set."""
        df = read_table(self.spark, self.data_dir, source)
        return df.where(received_before(self.cutoff)) if self.cutoff else df

    @cached_property
    def roster_rows(self) -> DataFrame:
        """Cleaned roster rows, including duplicates."""
        return cleaning.normalize_students(self.raw(STUDENTS), self.settings)

    @cached_property
    def students(self) -> DataFrame:
        """Cleaned roster, deduplicated to the first row per student."""
        return cleaning.clean_students(self.raw(STUDENTS), self.settings).select(
            *STUDENT_COLUMNS
        )

    @cached_property
    def tidy_grades(self) -> DataFrame:
        """Grades with row-level cleaning only. Skips scale detection, which needs an extra scan."""
        return cleaning.tidy_grades(self.raw(GRADES))

    @cached_property
    def grades(self) -> DataFrame:
        """Cleaned grades. The first access scans the scores once to detect each delivery's scale."""
        return cleaning.clean_grades(self.raw(GRADES), self.settings)

    @cached_property
    def enrollments(self) -> DataFrame:
        """Cleaned enrollments."""
        return cleaning.clean_enrollments(self.raw(ENROLLMENTS))

    @cached_property
    def results(self) -> DataFrame:
        """All students with their grade indicators and performance class."""
        return student_results(self.students, self.grades, self.settings.pass_mark)
