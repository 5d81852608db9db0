"""Skew-resistant window aggregations over ordered groups of any size.

A window partitioned by station sorts all of a station's rows in one task. This module instead
splits each group into consecutive blocks and computes running aggregates in two stages:

1. a window within each block aggregates that block's rows;
2. each block is reduced to one summary row, and the same window over a group's summaries gives
   each block the aggregate of the blocks before or after it.

The input is computed once and shuffled once, by group and block, and both stages reuse that shuffle.
Only a group's block summaries have to fit in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mizzle.functions.times import HOUR, period_index
from mizzle.operators.hot_keys import NUM_SALTS_COL, HotKeys
from mizzle.sources.folders import materialize

BLOCK = "_block"
BLOCK_HOURS = 2048
BLOCK_SECONDS = 2**19
BLOCK_SERIAL_BITS = 16


def hour_block(ts: Column | str = "ts") -> Column:
    """Return the block index of a timestamp, with ``BLOCK_HOURS`` hours per block."""
    return period_index(ts, BLOCK_HOURS * HOUR)


def serial_block(serial_col: Column | str) -> Column:
    """Return the block index of an integer, with ``2 ** BLOCK_SERIAL_BITS`` integers per block."""
    return F.shiftright(serial_col, BLOCK_SERIAL_BITS)


@dataclass(frozen=True)
class Fold:
    """Definition of a two-stage window aggregate. Create one with the factory functions below."""

    value: Column
    summarise: Callable[[Column, Column], Column]
    """Aggregate that reduces a block to one value, given its values and their sort key."""
    gather: Callable[[Column], Column]
    """Window function applied to the row values or block summaries in the frame."""
    frame: Callable[[WindowSpec, Sequence[str]], WindowSpec]
    combine: Callable[[Column, Column], Column]
    """Merges a row's within-block result with its block's cross-block result."""

    def over(self, group: Sequence[str], order: Sequence[str]) -> Column:
        """Return the fold as a regular window expression."""
        return self.gather(self.value).over(
            self.frame(Window.partitionBy(*group), order)
        )

    def reading(self, col_name: str) -> "Fold":
        """Return a copy of this fold that reads its values from the given column."""
        return replace(self, value=F.col(col_name))


def previous(value: Column) -> Fold:
    """Build a fold for the last non-null value strictly before the current row."""
    return Fold(value, _last_value, _last_in_frame, _preceding_window, F.coalesce)


def following(value: Column) -> Fold:
    """Build a fold for the first non-null value strictly after the current row."""
    return Fold(value, _first_value, _last_in_frame, _following_window, F.coalesce)


def earliest(value: Column) -> Fold:
    """Build a fold for the first non-null value in the group."""
    return Fold(value, _first_value, _first_in_frame, _unbounded_window, _take_outer)


def max_before(value: Column) -> Fold:
    """Build a fold for the running maximum, excluding the current row."""
    return Fold(
        value, lambda values, _: F.max(values), F.max, _preceding_window, F.greatest
    )


def sum_before(value: Column) -> Fold:
    """Build a fold for the running sum, excluding the current row (0 for the first row)."""
    return Fold(
        value, lambda values, _: F.sum(values), F.sum, _preceding_window, _null_safe_add
    )


def total(value: Column) -> Fold:
    """Build a fold for the sum over the entire group."""
    return Fold(
        value, lambda values, _: F.sum(values), F.sum, _unbounded_window, _take_outer
    )


@dataclass(frozen=True)
class Ordered:
    """A DataFrame grouped by ``keys``, ordered ascending by ``order`` and split into blocks.

    Keys must be non-null, the sort key must be unique within a group, and the ``block`` column must
    be non-decreasing in sort order. The constructors differ in how they bound the block size.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    block: str = BLOCK
    n_tasks: int | None = None
    """Number of shuffle partitions for the blocks; chosen by Spark by default."""

    @classmethod
    def by_hour(cls, rows: DataFrame, keys: Sequence[str]) -> "Ordered":
        """Split hourly series into blocks of at most ``BLOCK_HOURS`` rows."""
        return cls(rows.withColumn(BLOCK, hour_block()), keys, ["ts"])

    @classmethod
    def by_second(cls, rows: DataFrame, keys: Sequence[str]) -> "Ordered":
        """Split distinct whole-second timestamps into blocks of at most ``BLOCK_SECONDS`` rows."""
        return cls(
            rows.withColumn(BLOCK, period_index("ts", BLOCK_SECONDS)), keys, ["ts"]
        )

    @classmethod
    def by_serial(
        cls, rows: DataFrame, keys: Sequence[str], serial_col: str
    ) -> "Ordered":
        """Order by distinct integers, splitting hot keys every ``2 ** BLOCK_SERIAL_BITS`` integers.

        Other keys are not split, as their values may be sparse enough to give one block per row.
        """
        block = F.when(F.col(NUM_SALTS_COL) > 1, serial_block(serial_col)).otherwise(0)
        with_salt_counts = HotKeys(rows, keys).with_lanes(rows)
        return cls(
            with_salt_counts.withColumn(BLOCK, block).drop(NUM_SALTS_COL),
            keys,
            [serial_col],
        )

    @classmethod
    def by_range(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_tasks: int | None = None,
    ) -> "Ordered":
        """Use Spark's balanced range partitions as blocks, which works for any sort key.

        Only groups that span a partition boundary are split. The boundaries are sampled, so the
        rows are materialized to ensure that both stages see the same blocks.
        """
        partitioned = rows.repartitionByRange(
            *([n_tasks] if n_tasks else []), *keys, *order
        )
        blocks = materialize(partitioned.withColumn(BLOCK, F.spark_partition_id()))
        return cls(blocks, keys, order, n_tasks=n_tasks)

    def with_columns(self, columns: Mapping[str, Column]) -> "Ordered":
        """Return a copy with the given columns added, keeping the same groups and blocks."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def summarise(self, folds: Mapping[str, Fold], *extra_keys: str) -> DataFrame:
        """Reduce each group to one row of partial aggregates that the same folds can merge."""
        position = (
            F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)
        )
        return self.rows.groupBy(*self.keys, *extra_keys).agg(
            *[
                fold.summarise(fold.value, position).alias(name)
                for name, fold in folds.items()
            ]
        )

    def scan(self, folds: Mapping[str, Fold]) -> DataFrame:
        """Add one column per fold. Rows with a null key are dropped."""
        block_keys = [*self.keys, self.block]
        shuffled = replace(
            self,
            rows=_repartition_for_shuffle_reuse(self.rows, block_keys, self.n_tasks),
        )
        outer_cols = {name: f"_outer_{name}" for name in folds}
        cross_block = shuffled.summarise(folds, self.block).select(
            *block_keys,
            *[
                fold.reading(name).over(self.keys, [self.block]).alias(outer_cols[name])
                for name, fold in folds.items()
            ],
        )
        within_block = shuffled.rows.withColumns(
            {name: fold.over(block_keys, self.order) for name, fold in folds.items()}
        )
        combined = {
            name: fold.combine(F.col(name), F.col(outer_cols[name]))
            for name, fold in folds.items()
        }
        # The window output is already partitioned and sorted by block, as a sort-merge join requires.
        joined = within_block.join(cross_block.hint("merge"), block_keys, "left")
        return joined.withColumns(combined).drop(BLOCK, *outer_cols.values())


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Sort globally and add a 1-based row number. The result stays sorted."""
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {BLOCK: F.spark_partition_id(), output_col: F.monotonically_increasing_id()}
        )
    )
    rows_before = F.sum(F.count("*")).over(Window.orderBy(BLOCK)) - F.count("*")
    offsets = partitioned.groupBy(BLOCK).agg(
        (rows_before + 1 - F.min(output_col)).alias("_shift")
    )
    # Safe to broadcast: there is one offset per partition, regardless of the row count.
    joined = partitioned.join(F.broadcast(materialize(offsets)), BLOCK)
    return joined.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        BLOCK, "_shift"
    )


def get_top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit in every input partition before the shuffle, so
    a large group sends only a few rows to its task.
    """
    if n < 1:
        raise ValueError("the number of rows must be at least 1")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def shuffled_by(rows: DataFrame, keys: Sequence[str], n_tasks: int | None) -> DataFrame:
    """Repartition by ``keys`` into ``n_tasks`` partitions, or let Spark choose the count if unset."""
    return rows.repartition(n_tasks, *keys) if n_tasks else rows.repartition(*keys)


def _repartition_for_shuffle_reuse(
    rows: DataFrame, keys: Sequence[str], n_tasks: int | None
) -> DataFrame:
    """Repartition by ``keys`` so that all downstream branches reuse one shuffle.

    Spark only reuses an exchange across branches that need the same rows and columns. The not-null
    filter a join would add is therefore applied up front, and a one-row generator prevents column
    pruning.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    filtered = rows.filter(reduce(and_, [F.col(key).isNotNull() for key in keys]))
    unpruned = F.stack(F.lit(1), *value_cols).alias(*value_cols)
    return shuffled_by(filtered, keys, n_tasks).select(*keys, unpruned)


def _last_value(values: Column, position: Column) -> Column:
    return F.max_by(values, F.when(values.isNotNull(), position))


def _first_value(values: Column, position: Column) -> Column:
    return F.min_by(values, F.when(values.isNotNull(), position))


def _last_in_frame(values: Column) -> Column:
    return F.last(values, ignorenulls=True)


def _first_in_frame(values: Column) -> Column:
    return F.first(values, ignorenulls=True)


def _preceding_window(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return group.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _following_window(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    # Reverse the sort order, because Spark evaluates unbounded-following frames in quadratic time.
    return group.orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return group.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _take_outer(_inner: Column, outer: Column) -> Column:
    return outer


def _null_safe_add(inner: Column, outer: Column) -> Column:
    return F.coalesce(inner, F.lit(0)) + F.coalesce(outer, F.lit(0))
