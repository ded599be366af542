"""Compute student results for multiple settings profiles at once."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.functions.scores import looks_like_percent
from aulario.records.cleaning import normalize_score, with_scale_ceilings
from aulario.records.results import grade_summary, with_performance_class
from aulario.settings import TOP_SCORE, Settings

logger = logging.getLogger(__name__)

_PROFILE_SCHEMA = (
    "struct<perfil:string,pass_mark:double,top_score:double,scale_mode:string>"
)


def read_profiles(profiles: DataFrame) -> dict[str, Settings]:
    """Return the valid profiles in a settings table, keyed by name. Invalid ones are logged and skipped.

    The table is safe to collect: it is manually maintained config that doesn't grow with the data.
    """
    valid_profiles = {}
    for row in profiles.collect():
        try:
            valid_profiles[row["perfil"]] = Settings.from_mapping(row.asDict())
        except ValueError as error:
            logger.warning("refusing settings profile %r: %s", row["perfil"], error)
    return valid_profiles


def results_by_profile(
    students: DataFrame, tidy_grades: DataFrame, profiles: Mapping[str, Settings]
) -> DataFrame:
    """Return grade indicators and performance class for each profile and student.

    Grades are scanned twice regardless of the number of profiles: a delivery's scale ceiling doesn't
    depend on the profile, so it is joined once and then compared with each profile's top score.
    """
    exploded_profiles = F.inline(
        F.array(
            *(
                F.struct(
                    *map(
                        F.lit,
                        (
                            name,
                            profile.pass_mark,
                            profile.top_score,
                            profile.scale_mode,
                        ),
                    )
                )
                for name, profile in profiles.items()
            )
        ).cast(f"array<{_PROFILE_SCHEMA}>")
    )
    ceiling, top_score, mode = map(F.col, ("scale_ceiling", "top_score", "scale_mode"))
    min_top_score = min(
        (profile.top_score for profile in profiles.values()), default=TOP_SCORE
    )
    is_percent = (mode == "percent") | (
        (mode == "auto") & looks_like_percent(ceiling, top_score)
    )
    grades = (
        with_scale_ceilings(tidy_grades, tidy_grades, "lote", min_top_score)
        .select("id_alumno", "parsed_score", "scale_ceiling", exploded_profiles)
        .withColumn("nota", normalize_score(is_percent, top_score))
    )
    keys = ["perfil", "id_alumno"]
    summary = grade_summary(grades, keys, F.col("pass_mark"))
    student_profile_pairs = students.select("id_alumno", exploded_profiles).select(
        *keys
    )
    return with_performance_class(student_profile_pairs.join(summary, keys, "left"))
