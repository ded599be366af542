"""Roster upserts into the student table, and slowly changing dimension (SCD) history per student."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.functions.text import all_non_empty
from aulario.operators.keyed import dedup_keep_first
from aulario.operators.timeline import Timeline
from aulario.sinks.tables import StoredTable
from aulario.storage import Folder

TRACKED_FIELDS = ("grado", "correo", "sede")


class StudentTable:
    """The stored students, with an ``action`` column recording how each row was written."""

    def __init__(self, folder: Folder):
        self._table = StoredTable(folder, ["id_alumno"])

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, students: DataFrame) -> None:
        """Overwrite the table with clean student records."""
        self._table.replace(students.withColumn("action", F.lit("kept")))

    def apply(self, roster_rows: DataFrame) -> None:
        """Upsert each student's latest clean roster row, replacing all columns of any existing row."""
        stored_students = self.read()
        action = F.when(F.col("action").isNull(), "inserted").otherwise("replaced")
        self._table.upsert(
            dedup_keep_first(roster_rows, ["id_alumno"], F.desc("fila"))
            .join(stored_students.select("id_alumno", "action"), "id_alumno", "left")
            .withColumn("action", action)
            .select(*stored_students.columns)
        )


def build_roster_history(roster_rows: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each student's grade level, email and school, with validity periods.

    Rows are processed in arrival order. A row with unchanged tracked fields does not start a new version.
    """
    rows = roster_rows.where(all_non_empty("id_alumno")).select(
        "id_alumno", "recibido", "fila", F.struct(*TRACKED_FIELDS).alias("tracked")
    )
    versions = (
        Timeline.of(rows, ["id_alumno"], ["recibido", "fila"])
        .recent("last_two", F.col("tracked"), 2)
        .where(~F.col("tracked").eqNullSafe(F.get("last_two", 1)))
        .running_total("version_no", F.lit(1))
        .reversed()
        .recent("period", F.col("recibido"), 2)
    )
    valid_to = F.get("period", 1)
    return versions.rows().select(
        "id_alumno",
        "version_no",
        "tracked.*",
        F.col("recibido").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
