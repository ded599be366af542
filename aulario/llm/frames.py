"""Helpers for passing input columns through an operator and running Arrow UDFs over text columns."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2 * 1024 * 1024


class AliasedFrame:
    """A DataFrame with its columns aliased by position to avoid name collisions with intermediate columns."""

    def __init__(self, df: DataFrame):
        self._names = {f"_carried_{idx}": name for idx, name in enumerate(df.columns)}
        self.rows = df.toDF(*self._names)

    def __getitem__(self, name: str) -> Column:
        return F.col(self._alias(name))

    def _alias(self, name: str) -> str:
        for alias, original_name in self._names.items():
            if original_name == name:
                return alias
        raise ValueError(f"the table has no column {name!r}")

    def replace(self, name: str, value: Column) -> DataFrame:
        """Return the aliased DataFrame with the input column ``name`` set to ``value``."""
        return self.rows.withColumn(self._alias(name), value)

    def restore(self, df: DataFrame, **new_cols: Column) -> DataFrame:
        """Select the input columns under their original names, then ``new_cols``, replacing any of the same name."""
        input_cols = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in new_cols
        ]
        return df.select(
            *input_cols, *(value.alias(name) for name, value in new_cols.items())
        )


def get_chunk_slices(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of whole strings or lists, each about ``chunk_size`` bytes or elements plus at most one value."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    chunk_ids = (
        np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
        // chunk_size
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that bounds memory use by running in chunks sized on its first argument."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(col[chunk] for col in columns))
                for chunk in get_chunk_slices(columns[0])
            ]
        )

    # The UDF is deterministic, but marking it otherwise stops Spark from re-evaluating it in a downstream filter.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
