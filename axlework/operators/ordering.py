"""Window functions that scale to groups of any size.

A standard window processes each group in a single task. ``OrderedRows`` does that only when a size check
shows that every group is small. Otherwise it splits the groups into consecutive blocks, evaluates the window
within each block, and propagates one summary row per block across the block boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from axlework.execution import broadcast_if_small, materialize, materialize_and_count
from axlework.limits import WINDOW_ROWS

BLOCK_COLUMN = "_block"
MAX_BLOCKS = 1 << 16

AggregateSpec = tuple[Callable[[Column], Column], Column]

# Merge the aggregate of preceding blocks with the aggregate within the current block; either may be null.
_COMBINE_FUNCTIONS = {
    F.sum: lambda preceding, current: F.coalesce(
        preceding + current, preceding, current
    ),
    F.min: F.least,
    F.max: F.greatest,
}


def estimate_max_group_size(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> int:
    """Return an upper bound on the number of distinct values of the integer ``position_col`` in any group.

    The global range of positions usually shows that groups are small; rows are counted only if it does not.
    """
    low, high = df.agg(F.min(position_col), F.max(position_col)).first()
    span = 0 if low is None else high - low + 1
    if span <= WINDOW_ROWS.get(df.sparkSession):
        return span
    return min(span, *df.groupBy(*keys).count().agg(F.max("count")).first())


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, which must have no ties within a group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]
    blocked: bool = False
    cheap_to_reread: bool = False

    @classmethod
    def by_value(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> OrderedRows:
        """Order by arbitrary sort columns. Materializes the input; block boundaries come from range sampling."""
        materialized_df, row_count = materialize_and_count(df)
        num_blocks = min(
            math.ceil(row_count / WINDOW_ROWS.get(df.sparkSession)), MAX_BLOCKS
        )
        if num_blocks > 1:
            return cls.in_ranges(materialized_df, keys, order, num_blocks)
        return cls(materialized_df, keys, order, cheap_to_reread=True)

    @classmethod
    def in_ranges(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column],
        num_blocks: int,
    ) -> OrderedRows:
        """Range-partition the rows into ``num_blocks`` blocks of similar size; large groups span several blocks."""
        partitioned_df = df.repartitionByRange(num_blocks, *keys, *order)
        materialized_df = materialize(
            partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id())
        )
        return cls(materialized_df, keys, order, blocked=True, cheap_to_reread=True)

    @classmethod
    def by_position(
        cls, df: DataFrame, keys: Sequence[str], position_col: str, max_group_size: int
    ) -> OrderedRows:
        """Order by an integer column unique per group; get ``max_group_size`` from ``estimate_max_group_size``."""
        block_size = WINDOW_ROWS.get(df.sparkSession)
        if max_group_size > block_size:
            df = df.withColumn(BLOCK_COLUMN, F.floor(F.col(position_col) / block_size))
        return cls(df, keys, [F.col(position_col)], blocked=max_group_size > block_size)

    @classmethod
    def at_random(
        cls,
        materialized_df: DataFrame,
        keys: Sequence[str],
        id_column: str,
        group_size: int,
        seed: int,
    ) -> OrderedRows:
        """Give each group its own seeded random order. Hashes are uniform, so no range sampling is needed."""
        sort_hash = F.xxhash64(F.lit(seed), *keys, id_column)
        num_blocks = min(
            max(group_size / WINDOW_ROWS.get(materialized_df.sparkSession), 16),
            MAX_BLOCKS,
        )
        df = materialized_df.withColumn(
            BLOCK_COLUMN, F.shiftright(sort_hash, 64 - math.ceil(math.log2(num_blocks)))
        )
        return cls(
            df, keys, [sort_hash, F.col(id_column)], blocked=True, cheap_to_reread=True
        )

    def result(self) -> DataFrame:
        return self.rows.drop(BLOCK_COLUMN) if self.blocked else self.rows

    def derive(self, **columns: Column) -> OrderedRows:
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column | str) -> OrderedRows:
        return replace(self, rows=self.rows.where(condition))

    def numbered(self, name: str) -> OrderedRows:
        """Add a 1-based row number within each group."""
        return self.running(**{name: (F.sum, F.lit(1))})

    def running(self, **aggregates: AggregateSpec) -> OrderedRows:
        """Add cumulative aggregates, given as ``name=(F.sum | F.min | F.max, column)``, including the current row."""
        return self._accumulate(aggregates, Window.currentRow)

    def earlier(self, **aggregates: AggregateSpec) -> OrderedRows:
        """Like ``running``, but exclude the current row, so the result is null on a group's first row."""
        return self._accumulate(aggregates, -1)

    def previous(self, **values: Column) -> OrderedRows:
        """Add the lag of non-null ``values``; null on a group's first row. Requires ``by_position``."""
        return self._neighbour(values, F.lag, F.max_by)

    def following(self, **values: Column) -> OrderedRows:
        """Add the lead of non-null ``values``; null on a group's last row. Requires ``by_position``."""
        return self._neighbour(values, F.lead, F.min_by)

    def overall(self, **aggregates: Column) -> OrderedRows:
        """Evaluate plain aggregate expressions over each whole group and add the results to its rows."""
        if not self.blocked:
            group_window = Window.partitionBy(*self.keys)
            return self.derive(
                **{
                    name: agg_expr.over(group_window)
                    for name, agg_expr in aggregates.items()
                }
            )
        df = self._rereadable()
        summary_df = df.groupBy(*self.keys).agg(
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
        )
        joined_df = df.drop(*aggregates).join(
            broadcast_if_small(summary_df), list(self.keys)
        )
        return replace(self, rows=joined_df, cheap_to_reread=True)

    def _accumulate(
        self, aggregates: dict[str, AggregateSpec], frame_end: int
    ) -> OrderedRows:
        frame = self._inside_block().rowsBetween(Window.unboundedPreceding, frame_end)
        within_block = {
            name: agg_fn(column).over(frame)
            for name, (agg_fn, column) in aggregates.items()
        }
        if not self.blocked:
            return self.derive(**within_block)
        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self._carry(
            summaries={
                name: agg_fn(column) for name, (agg_fn, column) in aggregates.items()
            },
            carries={
                name: agg_fn(F.col(name)).over(preceding_blocks)
                for name, (agg_fn, _) in aggregates.items()
            },
            finish=lambda name, carried: _COMBINE_FUNCTIONS[aggregates[name][0]](
                carried, within_block[name]
            ),
        )

    def _neighbour(
        self, values: dict[str, Column], offset_fn: Callable, boundary_fn: Callable
    ) -> OrderedRows:
        within_block = {
            name: offset_fn(value).over(self._inside_block())
            for name, value in values.items()
        }
        if not self.blocked:
            return self.derive(**within_block)
        (position,) = self.order
        return self._carry(
            summaries={
                name: boundary_fn(value, position) for name, value in values.items()
            },
            carries={
                name: offset_fn(name).over(self._across_blocks()) for name in values
            },
            finish=lambda name, carried: F.coalesce(within_block[name], carried),
        )

    def _carry(
        self,
        summaries: dict[str, Column],
        carries: dict[str, Column],
        finish: Callable[[str, Column], Column],
    ) -> OrderedRows:
        """Aggregate each block, compute the values carried over from other blocks, and join them back to its rows."""
        df = self._rereadable()
        block_keys = [*self.keys, BLOCK_COLUMN]
        carry_df = (
            df.groupBy(*block_keys)
            .agg(*(summary.alias(name) for name, summary in summaries.items()))
            .select(
                *block_keys,
                *(carry.alias(f"_carried_{name}") for name, carry in carries.items()),
            )
        )
        result_df = (
            df.join(broadcast_if_small(carry_df), block_keys)
            .withColumns(
                {name: finish(name, F.col(f"_carried_{name}")) for name in carries}
            )
            .drop(*(f"_carried_{name}" for name in carries))
        )
        return replace(self, rows=result_df, cheap_to_reread=False)

    def _rereadable(self) -> DataFrame:
        return self.rows if self.cheap_to_reread else materialize(self.rows)

    def _inside_block(self) -> WindowSpec:
        partition_cols = [*self.keys, BLOCK_COLUMN] if self.blocked else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
