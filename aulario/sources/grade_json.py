"""Reader for JSON grade files: an array of records, either top-level or under ``calificaciones``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.functions import json_text
from aulario.functions.scores import coerce_numeric, scale_ceiling
from aulario.operators.columns import with_column_evaluated_once
from aulario.schemas import GRADE_FIELDS, REQUIRED_GRADE_FIELDS
from aulario.sources import verdicts

ENVELOPE_KEY = "calificaciones"


def parse(files_df: DataFrame) -> DataFrame:
    """Return one row per grade file with its verdict, distinct JSON keys (``columns``) and records."""
    objects = F.col("_objects")
    content = F.col("contenido").cast("string")
    objects_df = with_column_evaluated_once(
        files_df, "_objects", json_text.parse_objects(content, ENVELOPE_KEY)
    )
    is_malformed = objects.isNull() | F.exists(objects, lambda record: record.isNull())
    missing_fields = F.concat_ws(
        ", ",
        *(
            F.when(~F.arrays_overlap("columns", F.lit(list(names))), " or ".join(names))
            for names in REQUIRED_GRADE_FIELDS
        ),
    )
    return verdicts.validate_files(
        with_column_evaluated_once(
            objects_df, "columns", json_text.get_distinct_keys(objects)
        ),
        F.transform(objects, json_text.last_key_wins),
        verdicts.invalid_encoding_rule(),
        (is_malformed, verdicts.MALFORMED, "not a valid JSON array of objects"),
        (
            missing_fields != "",
            verdicts.MISSING_COLUMN,
            F.concat(F.lit("no record has "), missing_fields),
        ),
    ).drop("_objects")


def expand(parsed_df: DataFrame) -> DataFrame:
    """Explode files into one row per record, with raw values and unknown keys in the ``extras`` map.

    Each file is one delivery and still occupies a single input row, so its ``scale_ceiling`` is added
    to every record without a shuffle. On the file-level row, ``extras`` lists all the file's unknown keys.
    """
    record = F.col("record")
    # Use a separate transform per step, since a lambda re-evaluates a subexpression on every use.
    tagged_scores = F.transform(
        "records", lambda obj: json_text.get_member(obj, "nota")
    )
    raw_scores = F.transform(tagged_scores, json_text.scalar_text)
    ceilings = F.transform(
        raw_scores, lambda score: scale_ceiling(coerce_numeric(score))
    )
    extra_keys = F.array_except("columns", F.lit(list(GRADE_FIELDS)))
    file_extras = F.map_from_entries(
        F.transform(extra_keys, lambda key: F.struct(key, F.lit("")))
    )
    extras = F.when(
        record.isNotNull(), json_text.get_extra_members(record, GRADE_FIELDS)
    )
    return verdicts.explode_records(
        parsed_df.withColumn("scale_ceiling", F.array_max(ceilings))
    ).select(
        *verdicts.FILE_COLUMNS,
        "record_no",
        *(
            json_text.scalar_text(json_text.get_member(record, name)).alias(name)
            for name in GRADE_FIELDS
        ),
        extras.when(verdicts.is_usable(), file_extras).alias("extras"),
        "scale_ceiling",
    )
