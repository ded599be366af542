"""Helpers to flatten and inspect the extra, non-standard columns in source files."""

from collections.abc import Collection, Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.functions.text import or_empty
from aulario.operators.columns import quoted_col

# Column metadata key for an extra column's original name in the source file.
ORIGINAL_NAME_KEY = "sent_as"


def flatten_extras(
    df: DataFrame, names: Iterable[str], joined_columns: Collection[str] = ()
) -> DataFrame:
    """Flatten the ``extras`` map into one string column per key in ``names``, with ``''`` for missing values.

    Names are preserved, with two exceptions. A name that is also in ``joined_columns`` gets the suffix ``_x``,
    and the joined column gets ``_y``. A name that is empty or already in use (case-insensitively, as in SQL)
    gets the first available suffix of ``_2``, ``_3`` and so on.
    """
    names = sorted(names)
    base_aliases = {
        name: f"{name}_y" if name in joined_columns and name in names else name
        for name in df.columns
    }
    used_names = {
        "",
        *(alias.lower() for name, alias in base_aliases.items() if name != "extras"),
    }
    extra_aliases = {
        name: f"{name}_x" if name in joined_columns else name for name in names
    }
    reserved_names = {alias.lower() for alias in extra_aliases.values()}
    extra_columns = []
    for name, alias in extra_aliases.items():
        if alias.lower() in used_names:
            candidates = (f"{extra_aliases[name]}_{suffix}" for suffix in count(2))
            alias = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names | reserved_names
            )
        used_names.add(alias.lower())
        extra_columns.append(
            or_empty(F.col("extras")[name]).alias(
                alias, metadata={ORIGINAL_NAME_KEY: name}
            )
        )
    base_columns = [
        quoted_col(name).alias(alias) for name, alias in base_aliases.items()
    ]
    extras_index = df.columns.index("extras")
    return df.select(
        *base_columns[:extras_index], *extra_columns, *base_columns[extras_index + 1 :]
    )


def get_extra_column_names(df: DataFrame) -> list[str]:
    """Collect the distinct keys of the ``extras`` map."""
    return [
        name
        for (name,) in df.select(F.explode(F.map_keys("extras"))).distinct().collect()
    ]


def drop_extra_columns(df: DataFrame) -> DataFrame:
    """Drop the columns added by ``flatten_extras`` and restore the standard column names."""
    standard_columns = (
        field.name for field in df.schema if ORIGINAL_NAME_KEY not in field.metadata
    )
    return df.select(
        *(quoted_col(name).alias(name.removesuffix("_y")) for name in standard_columns)
    )


def count_extra_values(df: DataFrame) -> DataFrame:
    """Count rows by ``id_alumno``, extra column and non-empty ``value``."""
    original_names = {
        field.name: field.metadata[ORIGINAL_NAME_KEY]
        for field in df.schema
        if ORIGINAL_NAME_KEY in field.metadata
    }
    entries = F.array(
        *(
            F.struct(F.lit(name), quoted_col(alias).alias("value"))
            for alias, name in original_names.items()
        )
    )
    return (
        df.select(
            or_empty(F.col("id_alumno")).alias("id_alumno"),
            F.inline(entries.cast("array<struct<column_name: string, value: string>>")),
        )
        .where(F.col("value") != "")
        .groupBy("id_alumno", "column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )
