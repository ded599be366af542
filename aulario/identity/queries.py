"""Queries that detect duplicate registrations in the landed roster."""

from pyspark.sql import DataFrame, SparkSession

from aulario.identity import linkage, rules
from aulario.records.landed import Records


def similar_student_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: pairs of student IDs with the same birth date and similar names."""
    return rules.find_similar_pairs(Records(spark, data_dir).students)


def linked_student_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group student IDs linked, directly or transitively, by email or by name and birth date."""
    return rules.find_linked_groups(Records(spark, data_dir).students)


def student_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one merged record per student, with match probabilities learned from the roster itself."""
    return linkage.merge_pupils(linkage.link_rows(Records(spark, data_dir).roster_rows))


def student_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ID to the student's first ID, so that grades can be combined across registrations."""
    return linkage.build_id_crosswalk(
        linkage.link_rows(Records(spark, data_dir).roster_rows)
    )
