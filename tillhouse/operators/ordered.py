"""Running totals and next values within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

_BLOCK_COLUMN = "_block"
_CARRY_COLUMN = "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions that avoid shuffling a whole group to a single task.

    Rows are range-partitioned by group keys and sort order into equal-sized blocks, so a large group spans many blocks.
    Each function runs within a block and combines its result with a carry value, a one-row aggregate of the group's
    other blocks. Group keys must not be null, and `order` must be unique within a group.
    """

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            _BLOCK_COLUMN, F.spark_partition_id()
        )
        # Range boundaries are sampled. Materializing fixes them, so aggregates and windows see the same blocks.
        return cls(materialize(partitioned), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(_BLOCK_COLUMN)

    def with_running_total(self, name: str, value: Column) -> OrderedGroups:
        """Add the running total of a non-null `value` within each group, including the current row."""
        preceding_blocks = self._across().rowsBetween(Window.unboundedPreceding, -1)
        df = self._carrying(
            F.sum(value), lambda total_col: F.sum(total_col).over(preceding_blocks)
        )
        block_running_total = F.sum(value).over(
            self._within().rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._adding(
            df, name, block_running_total + F.coalesce(_CARRY_COLUMN, F.lit(0))
        )

    def with_row_number(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.with_running_total(name, F.lit(1))

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next non-null `value` after the current row within each group."""
        # Both frames look backwards over a descending order, because Spark recomputes a frame that ends at
        # UNBOUNDED FOLLOWING for every row.
        following_blocks = self._across(descending=True).rowsBetween(
            Window.unboundedPreceding, -1
        )
        following_rows = self._within(descending=True).rowsBetween(
            Window.unboundedPreceding, -1
        )
        first_in_block = F.min_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        df = self._carrying(
            first_in_block,
            lambda first_col: F.last(first_col, ignorenulls=True).over(
                following_blocks
            ),
        )
        return self._adding(
            df,
            name,
            F.coalesce(
                F.last(value, ignorenulls=True).over(following_rows), _CARRY_COLUMN
            ),
        )

    def _within(self, descending: bool = False) -> WindowSpec:
        return Window.partitionBy(_BLOCK_COLUMN, *self.keys).orderBy(
            *map(F.desc if descending else F.asc, self.order)
        )

    def _across(self, descending: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            F.desc(_BLOCK_COLUMN) if descending else F.asc(_BLOCK_COLUMN)
        )

    def _carrying(
        self, block_agg: Column, compute_carry: Callable[[str], Column]
    ) -> DataFrame:
        aggregates = self.blocked.groupBy(_BLOCK_COLUMN, *self.keys).agg(
            block_agg.alias(_CARRY_COLUMN)
        )
        carry_df = aggregates.withColumn(
            _CARRY_COLUMN, compute_carry(_CARRY_COLUMN)
        ).filter(F.col(_CARRY_COLUMN).isNotNull())
        # Only the group that spans a block boundary has a carry value, so at most one row per block is broadcast.
        return self.blocked.join(
            F.broadcast(carry_df), [_BLOCK_COLUMN, *self.keys], "left"
        )

    def _adding(self, df: DataFrame, name: str, value: Column) -> OrderedGroups:
        return replace(self, blocked=df.withColumn(name, value).drop(_CARRY_COLUMN))
