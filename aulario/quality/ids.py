"""Data quality checks on student ids: referential integrity, conflicting duplicates, heavy hitters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.functions.text import or_empty
from aulario.operators.columns import union_all

COMPARED_FIELDS = ("nombre", "apellido", "grado", "correo", "fecha_nacimiento", "sede")

# An id is a heavy hitter if it accounts for at least 1 in N grade rows.
HEAVY_HITTER_ONE_IN = 5_000


def find_orphan_records(
    students: DataFrame, grades: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Return ids missing from at least one source, with a roster flag and grade and enrollment counts.

    For an id not in the roster, ``suggested_id`` is a case-insensitive match from the roster, if any.
    """
    sources = {
        "in_roster": students,
        "grade_rows": grades,
        "enrollment_rows": enrollments,
    }
    id_occurrences = union_all(
        df.select("id_alumno", F.lit(1).alias(name)) for name, df in sources.items()
    )
    lowercase_id = F.lower("id_alumno")
    suggestions = students.groupBy(lowercase_id.alias("lowered")).agg(
        F.min("id_alumno").alias("like")
    )
    return (
        id_occurrences.groupBy("id_alumno")
        .agg(*(F.count(name).alias(name) for name in sources))
        .where(F.least(*sources) == 0)
        .withColumns({"in_roster": F.col("in_roster") > 0, "lowered": lowercase_id})
        .join(suggestions, "lowered", "left")
        .select(
            "id_alumno",
            *sources,
            F.when(~F.col("in_roster"), F.col("like")).alias("suggested_id"),
        )
    )


def find_duplicate_conflicts(roster_rows: DataFrame) -> DataFrame:
    """Return duplicate ids in the cleaned roster, with their version counts and conflicting fields."""

    def get_name_if_conflicting(name: str) -> Column:
        value = or_empty(F.col(name))
        return F.when(F.min(value) != F.max(value), name)

    return (
        roster_rows.groupBy("id_alumno", *COMPARED_FIELDS)
        .agg(F.count("*").alias("copies"), F.min("fila").alias("fila"))
        .groupBy("id_alumno")
        .agg(
            F.sum("copies").alias("source_rows"),
            F.min("fila").alias("kept_fila"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *map(get_name_if_conflicting, COMPARED_FIELDS)).alias(
                "differing_fields"
            ),
        )
        .where(F.col("source_rows") > 1)
    )


def find_heavy_hitter_ids(
    grades: DataFrame, one_in_n: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return ids with at least ``1 / one_in_n`` of all grade rows, with their row counts and the total.

    Counts are exact: partial aggregation before the shuffle means a sketch would save little.
    """
    return (
        grades.groupBy("id_alumno")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", grades.agg(F.count("*")).scalar())
        .where(F.col("approx_rows") * one_in_n >= F.col("total_rows"))
    )
