"""Parquet tables with retry-safe replace, append and upsert operations."""

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aulario.operators.columns import union_all
from aulario.operators.keyed import dedup_keep_first, filter_by_keys
from aulario.sinks import versions
from aulario.storage import Folder, materialize

# Writes are incremental. Above this many live versions, the newest are compacted into one.
MAX_LIVE_VERSIONS = 8

# Lookups of up to this many values read only the matching pages. Larger ones would touch most pages anyway.
MAX_PUSHDOWN_VALUES = 64
_PAGE_ROWS = 2_000


class StoredTable:
    """A versioned table stored in a folder, unique on ``keys`` if any are given.

    Plain Parquet has no MERGE and can't be overwritten while it is being read, so changes are
    written as new versions and merged on read. Writes that specify a ``batch`` id are
    idempotent.

    Each file is sorted by ``sorted_by`` (the first key by default), so lookups for a small batch can
    use Parquet's page index to skip nearly all stored rows.
    """

    def __init__(
        self, folder: Folder, keys: Sequence[str] = (), sorted_by: str | None = None
    ):
        self.folder = folder
        self.keys = list(keys)
        self._sorted_by = sorted_by or next(iter(keys), None)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return any(versions.iter_complete_versions(self.folder))

    def has_batch(self, batch: str | int | None) -> bool:
        """Return whether a write for ``batch`` has been committed."""
        return self._written_by(batch) is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._combined(self._live_paths())

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose keys are in ``keys_df``. Small lookups scan and shuffle little extra data."""
        paths = self._live_paths()
        matched_df = filter_by_keys(
            self._numbered(paths).where(self.near(keys_df)), keys_df, self.keys, "semi"
        )
        return self._newest(matched_df) if len(paths) > 1 else matched_df.drop("_write")

    def near(self, keys_df: DataFrame) -> Column:
        """Build a pushdown filter matching at least the rows whose ``sorted_by`` value is in ``keys_df``."""
        sample_rows = keys_df.select(self._sorted_by).take(_PAGE_ROWS)
        # Skip the distinct query if the sample covers all rows or already exceeds the pushdown limit.
        if len(sample_rows) < _PAGE_ROWS or len(set(sample_rows)) > MAX_PUSHDOWN_VALUES:
            return _build_pushdown_filter(self._sorted_by, set(sample_rows))
        return _build_pushdown_filter_from_df(keys_df, self._sorted_by)

    def replace(self, df: DataFrame, batch: str | int | None = None) -> DataFrame:
        """Replace the table contents with ``df`` and return the rows read back from storage."""
        path = versions.replace_output(
            self.folder, self._writer(df), _batch_label(batch)
        )
        self._schema = df.schema
        return self._scan(path)

    def append(self, df: DataFrame, batch: str | int | None = None) -> DataFrame:
        """Append ``df`` without modifying existing files and return its rows read back from storage.

        If ``batch`` is already committed, return the rows from that earlier write instead.
        """
        existing_version = self._written_by(batch)
        if existing_version:
            return self._scan((self.folder / existing_version.name).path)
        path = versions.write_version(
            self.folder, self._writer(df), _batch_label(batch), versions.PART
        )
        self._schema = df.schema
        self._fold()
        return self._scan(path)

    def upsert(self, df: DataFrame, batch: str | int | None = None) -> DataFrame:
        """Upsert whole rows from ``df``, which must have one row per key.

        The return value is the same as for ``append``.
        """
        if not self.keys:
            raise ValueError(f"the table in {self.folder.path} has no key to upsert by")
        return self.append(df, batch)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: str | int | None = None,
    ) -> None:
        """Apply ``combine`` to the union of ``df`` and the stored rows with matching keys, then upsert the result.

        ``combine`` must return one row per key and preserve its input columns. It must also be
        associative: combining rows all at once or in stages must give the same result.
        """
        if self.has_batch(batch):
            return
        if self.exists():
            df = materialize(combine(df))
            df = df.unionByName(self.read_keys(df))
        self.upsert(combine(df), batch)

    def _fold(self) -> None:
        """Compact the newest versions into one if there are too many, skipping much larger older ones.

        A large table is therefore rewritten only once its accumulated changes reach half its size.
        """
        live_versions = versions.list_live_versions(self.folder)
        if len(live_versions) <= MAX_LIVE_VERSIONS:
            return
        folders = [self.folder / version.name for version in live_versions]
        sizes, start = [folder.size_bytes() for folder in folders], len(
            live_versions
        ) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        writer = self._writer(
            self._combined([folder.path for folder in folders[start:]])
        )
        versions.write_version(
            self.folder, writer, None, f"from{live_versions[start].first_number}"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self._sorted_by is None:
            return df.write.format("parquet")
        sorted_df = df.sortWithinPartitions(self._sorted_by)
        return sorted_df.write.format("parquet").option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        )

    def _combined(self, paths: Sequence[str]) -> DataFrame:
        base_path, *delta_paths = paths
        if not (self.keys and delta_paths):
            return self._scan(*paths)
        changes_df = self._numbered(delta_paths)
        unchanged_df = filter_by_keys(
            self._scan(base_path), changes_df, self.keys, "anti"
        )
        return unchanged_df.unionByName(
            self._newest(changes_df)
            if len(delta_paths) > 1
            else self._scan(*delta_paths)
        )

    def _written_by(self, batch: str | int | None) -> versions.Version | None:
        if batch is None:
            return None
        return next(versions.iter_complete_versions(self.folder, str(batch)), None)

    def _live_paths(self) -> list[str]:
        live_versions = versions.list_live_versions(self.folder)
        if not live_versions:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return [(self.folder / version.name).path for version in live_versions]

    def _numbered(self, paths: Sequence[str]) -> DataFrame:
        return union_all(
            self._scan(path).withColumn("_write", F.lit(write_index))
            for write_index, path in enumerate(paths)
        )

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        return dedup_keep_first(versioned_df, self.keys, F.desc("_write")).drop(
            "_write"
        )

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.folder.spark.read
        df = (reader if self._schema is None else reader.schema(self._schema)).parquet(
            *paths
        )
        self._schema = df.schema
        return df


class PeriodTable(StoredTable):
    """A keyed table that grows by ``period``, a key column such as the year.

    Files are sorted by period and then by the first key, so even a large batch can skip unrelated periods.
    """

    def __init__(self, folder: Folder, keys: Sequence[str], period: str):
        if period not in keys:
            raise ValueError(f"the period {period!r} must be one of the keys")
        super().__init__(folder, keys)
        self._period = period

    def near(self, keys_df: DataFrame) -> Column:
        """Build a pushdown filter matching at least the rows whose period and first key are in ``keys_df``."""
        return _build_pushdown_filter_from_df(keys_df, self._period) & super().near(
            keys_df
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.sortWithinPartitions(self._period, self._sorted_by)
        return sorted_df.write.format("parquet").option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        )


def _build_pushdown_filter_from_df(keys_df: DataFrame, column: str) -> Column:
    return _build_pushdown_filter(
        column, keys_df.select(column).distinct().take(MAX_PUSHDOWN_VALUES + 1)
    )


def _build_pushdown_filter(column: str, values: Collection[Row]) -> Column:
    """Build a filter matching ``column`` to any of ``values``, or an always-true filter if there are too many."""
    if len(values) > MAX_PUSHDOWN_VALUES:
        return F.lit(True)
    # Use ORed equality checks because Parquet would treat a long IN list as a min/max range filter.
    return reduce(
        or_, (F.col(column).eqNullSafe(value) for (value,) in values), F.lit(False)
    )


def _batch_label(batch: str | int | None) -> str | None:
    return None if batch is None else str(batch)
