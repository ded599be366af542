"""Ordered window functions that scale to skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aulario.operators.keyed import null_safe_join_conditions
from aulario.operators.skew import find_hot_keys, join_hot_keys
from aulario.storage import materialize


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, for running totals, forward fills and trailing windows.

    A standard window sorts all of a key's rows in one task, so it is used only for keys that aren't
    hot. Hot keys are range-partitioned into consecutive blocks instead. Each block is windowed
    independently and then combined with a single aggregate of the preceding blocks.

    ``order`` must uniquely identify each row within a key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    blocks: DataFrame | None = None
    descending: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Build a timeline, eagerly finding the hot keys of ``df`` and partitioning them into blocks."""
        hot_keys = materialize(find_hot_keys(df, keys))
        if hot_keys.isEmpty():
            return cls(keys, order, df)
        # Range partitioning reads its input twice, so first separate hot and ordinary keys in one pass.
        flagged = join_hot_keys(df, hot_keys, keys, "left").withColumn(
            "_hot", F.col("_parts").isNotNull().cast("int")
        )
        partitioned = materialize(flagged.drop(*hot_keys.columns), partition_by="_hot")
        ordinary, skewed = (
            partitioned.where(F.col("_hot") == is_hot).drop("_hot") for is_hot in (0, 1)
        )
        # Range bounds are sampled, so materialize the blocks to keep them stable.
        blocks = skewed.repartitionByRange(*keys, *order).withColumn(
            "_block", F.spark_partition_id()
        )
        return cls(keys, order, ordinary, materialize(blocks))

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far, in no particular order."""
        if self.blocks is None:
            return self.ordinary
        return self.ordinary.unionByName(self.blocks.drop("_block"))

    def reversed(self) -> Timeline:
        """Return the timeline in reverse order, so that windows look ahead."""
        return replace(self, descending=not self.descending)

    def where(self, condition: Column) -> Timeline:
        """Filter the timeline by ``condition``; later steps see only the matching rows."""
        blocks = None if self.blocks is None else self.blocks.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), blocks=blocks)

    def running_total(self, name: str, value: Column) -> Timeline:
        """Add the sum of the non-null ``value`` up to and including each row."""
        return self._accumulate(
            name,
            within=lambda window: F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            before=lambda end_value, window: F.sum(end_value).over(
                _preceding_rows_frame(window)
            ),
            combine=lambda carry, current: F.coalesce(carry, F.lit(0)) + current,
        )

    def last_known(self, name: str, value: Column) -> Timeline:
        """Add the latest non-null ``value`` up to and including each row (forward fill)."""
        return self._accumulate(
            name,
            within=lambda window: F.last(value, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            before=lambda end_value, window: F.last(end_value, ignorenulls=True).over(
                _preceding_rows_frame(window)
            ),
            combine=lambda carry, current: F.coalesce(current, carry),
        )

    def recent(self, name: str, value: Column, n: int) -> Timeline:
        """Add an array of each non-null ``value`` in the last ``n`` rows, current row first."""

        def collect_reversed(column: Column, frame: WindowSpec) -> Column:
            return F.reverse(F.collect_list(column).over(frame))

        return self._accumulate(
            name,
            within=lambda window: collect_reversed(value, window.rowsBetween(1 - n, 0)),
            before=lambda end_value, window: F.flatten(
                collect_reversed(end_value, window.rowsBetween(-n, -1))
            ),
            combine=lambda carry, current: F.slice(F.concat(current, carry), 1, n),
        )

    def _window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.descending else F.asc, order)
        )

    def _accumulate(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        before: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Timeline:
        """Add a cumulative column.

        ``within`` computes it over consecutive rows. ``before`` aggregates the final values of the
        preceding blocks, and ``combine`` merges that aggregate with a value computed within a block.
        """
        ordinary = self.ordinary.withColumn(
            name, within(self._window(self.keys, self.order))
        )
        if self.blocks is None:
            return replace(self, ordinary=ordinary)
        block_keys = [*self.keys, "_block"]
        partials = self.blocks.withColumn(
            name, within(self._window(block_keys, self.order))
        )
        last_by = F.min_by if self.descending else F.max_by
        carries = (
            partials.groupBy(*block_keys)
            .agg(last_by(name, F.struct(*self.order)).alias("_end"))
            .withColumn(
                "_carried", before(F.col("_end"), self._window(self.keys, ["_block"]))
            )
        )
        blocks = (
            partials.alias("own")
            .join(
                carries.alias("earlier"),
                null_safe_join_conditions("own", "earlier", block_keys),
            )
            .select("own.*", "_carried")
            .withColumn(name, combine(F.col("_carried"), F.col(name)))
            .drop("_carried")
        )
        return replace(self, ordinary=ordinary, blocks=blocks)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
