"""Rule-based detection of likely duplicate registrations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.functions.text import is_email, all_non_empty
from aulario.operators.columns import union_all
from aulario.operators.components import connected_components, star_edges
from aulario.operators.joins import lookup_join, salted_join
from aulario.operators.similarity import find_similar_text_pairs
from aulario.storage import materialize

_BIRTH_DATE = "fecha_nacimiento"


def _has_name_and_birth_date() -> Column:
    return all_non_empty("nombre", "apellido") & F.col(_BIRTH_DATE).isNotNull()


def find_similar_pairs(students: DataFrame) -> DataFrame:
    """Find all pairs of students with the same birth date and full names within an edit distance of two.

    Matching is case-insensitive. Distinct names are compared once and then joined back to their students.
    """
    full_name = F.lower(F.concat_ws(" ", "nombre", "apellido")).alias("name")
    student_names = materialize(
        students.where(all_non_empty("id_alumno") & _has_name_and_birth_date()).select(
            _BIRTH_DATE, full_name, "id_alumno"
        )
    )
    duplicate_names = (
        student_names.groupBy(_BIRTH_DATE, "name").count().where(F.col("count") > 1)
    )
    name = F.col("name")
    name_matches = union_all(
        [
            find_similar_text_pairs(student_names, [_BIRTH_DATE], "name"),
            duplicate_names.select(
                _BIRTH_DATE,
                name.alias("text_a"),
                name.alias("text_b"),
                F.lit(0).alias("distance"),
            ),
        ]
    )
    with_left_id = materialize(
        name_matches.join(
            student_names.toDF(_BIRTH_DATE, "text_a", "one"), [_BIRTH_DATE, "text_a"]
        )
    )
    pairs = salted_join(
        with_left_id,
        student_names.toDF(_BIRTH_DATE, "text_b", "other"),
        [_BIRTH_DATE, "text_b"],
        split_left_by="one",
        split_right_by="other",
    )
    return pairs.where(
        (F.col("distance") > 0) | (F.col("one") < F.col("other"))
    ).select(
        F.least("one", "other").alias("id_a"),
        F.greatest("one", "other").alias("id_b"),
        _BIRTH_DATE,
        "distance",
    )


def find_linked_groups(students: DataFrame) -> DataFrame:
    """Group students into connected components linked by email or by name and birth date.

    The group ID is the smallest student ID in the group. An unlinked student forms a group of one.
    """
    name_birth_date_key = F.array(F.lower("nombre"), F.lower("apellido"), _BIRTH_DATE)
    match_keys = F.array(
        F.when(is_email(F.col("correo")), F.array(F.lower("correo"))),
        F.when(_has_name_and_birth_date(), name_birth_date_key),
    )
    student_keys = materialize(
        students.where(all_non_empty("id_alumno")).select(
            "id_alumno", F.array_compact(match_keys).alias("ties")
        )
    )
    edges = star_edges(
        student_keys.select("id_alumno", F.explode("ties").alias("tie")),
        ["tie"],
        "id_alumno",
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "id_alumno")
    )
    groups = components.groupBy("component").agg(
        F.min("id_alumno").alias("group_id"), F.count("*").alias("group_size")
    )
    members = lookup_join(components, groups, ["component"], split_by="id_alumno")
    return student_keys.join(members, "id_alumno", "left").select(
        "id_alumno",
        F.coalesce("group_id", "id_alumno").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
