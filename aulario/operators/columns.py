"""Helpers for validating, filling, renaming and aligning columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.functions.text import normalize_key


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(
    df: DataFrame, source: str, *required: str | tuple[str, ...]
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing missing columns. A tuple requires any one of its names."""
    alternatives = [(names,) if isinstance(names, str) else names for names in required]
    missing = [
        " or ".join(names)
        for names in alternatives
        if set(names).isdisjoint(df.columns)
    ]
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")
    return df


def add_missing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any ``columns`` missing from ``df`` as null string columns."""
    missing = {
        name: F.lit(None).cast("string") for name in columns if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Replace nulls with ``''`` in every string column."""
    return df.fillna("")


def trim_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert ``columns`` to trimmed strings, replacing nulls with ``''``. Missing columns are skipped."""
    existing = [name for name in columns if name in df.columns]
    return df.withColumns({name: _trimmed(name) for name in existing})


@cache
def _trimmed(name: str) -> Column:
    # Cached because every job reuses the same few expressions, and each takes hundreds of JVM calls to build.
    return normalize_key(F.col(name))


def rename_aliases(df: DataFrame, alias_to_name: Mapping[str, str]) -> DataFrame:
    """Rename alias columns to their canonical names. If both exist, the alias fills null and ``''`` values."""
    for alias, name in alias_to_name.items():
        if {alias, name} <= set(df.columns):
            value = F.when(F.col(name) != "", F.col(name)).otherwise(F.col(alias))
            df = df.withColumn(name, value).drop(alias)
        else:
            df = df.withColumnRenamed(alias, name)
    return df


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``schema``, filling missing columns with nulls and dropping extras."""
    return df.select(
        *(
            (F.col(name) if name in df.columns else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in schema.items()
        )
    )


def suffix_overlapping_columns(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join with ``_x`` and ``_y`` appended to their shared non-key column names."""
    overlapping = set(left.columns) & set(right.columns) - set(join_keys)
    return (
        left.withColumnsRenamed({name: f"{name}_x" for name in overlapping}),
        right.withColumnsRenamed({name: f"{name}_y" for name in overlapping}),
    )


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, object]
) -> DataFrame:
    """Create a single-row DataFrame from literals, entirely within the JVM."""
    columns = (F.lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression must be evaluated only once per row, such as parsing a file.

    The optimizer inlines a regular ``withColumn`` expression into downstream filters and lambdas,
    but does not inline a generator's output.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions on cleaned or parsed columns that a scan cannot use.

    A regular filter is pushed below the projection and recomputes those columns. That can also grow
    the generated code beyond the JVM's compilation limit, making the whole stage many times slower.
    """
    match_marker = F.when(condition, F.array(F.lit(True)))
    return df.withColumn("_kept", F.explode(match_marker)).drop("_kept")
