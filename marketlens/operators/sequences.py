"""Lags, leads and running totals over groups that are too large for one task.

A plain window sorts each group in a single task, and one asset or one cycle may hold a third of
the table. Here a group is split into consecutive *blocks*: days for a time series, quantile ranges
for a sequence of values. Each block is aggregated to one row, and a small window over those
partial aggregates computes each block's carry-in value. That value is prepended to the block as a
seed row, and a second window computes the per-row results, which match the plain window exactly.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_first,
    first,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    product,
    when,
    xxhash64,
)

from marketlens.functions.numbers import as_column
from marketlens.functions.times import to_utc_date
from marketlens.session import get_bucket_count


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the preceding rows, the following rows or all rows of a group."""

    value: Column | str
    side: Literal["before", "after", "overall"]
    # An aggregate function that can also merge its own partial results, such as sum or max.
    fold: Callable[[Column], Column]
    # The default result when there are no values to aggregate.
    empty: int | None = None
    # For an order-dependent fold: selects a block's value by the order column.
    pick: Callable[[Column, Column], Column] | None = None

    def inherited(
        self, value: Column, keys: Sequence[str], order: str, block: str
    ) -> Column:
        """For rows grouped by block, return the carry-in: the aggregate over blocks on ``side``."""
        if self.pick:
            partial_agg = self.pick(value, when(value.isNotNull(), col(order)))
        else:
            partial_agg = self.fold(value)
        group_window = Window.partitionBy(*keys)
        frame = (
            group_window
            if self.side == "overall"
            else self._approaching(group_window, block)
        )
        return self.fold(partial_agg).over(frame)

    def finished(
        self, value: Column, keys: Sequence[str], order: str, block: str
    ) -> Column:
        """Return the per-row result for a block whose seed row (null ``order``) holds the carry-in."""
        frame = self._approaching(Window.partitionBy(*keys, block), order)
        result = (first if self.side == "overall" else self.fold)(value).over(frame)
        return coalesce(result, lit(self.empty))

    def _approaching(self, window: WindowSpec, order: str) -> WindowSpec:
        # Sort descending to look ahead: a growing frame takes linear time, a shrinking one doesn't.
        direction = desc_nulls_first if self.side == "after" else asc_nulls_first
        return window.orderBy(direction(order)).rowsBetween(
            Window.unboundedPreceding, -1
        )


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def previous_non_null(value: Column | str) -> WindowAggregate:
    """The nearest preceding non-null value."""
    return WindowAggregate(value, "before", _last_non_null, pick=max_by)


def next_non_null(value: Column | str) -> WindowAggregate:
    """The nearest following non-null value."""
    return WindowAggregate(value, "after", _last_non_null, pick=min_by)


def max_before(value: Column | str) -> WindowAggregate:
    """The maximum of the preceding values; null for the first row."""
    return WindowAggregate(value, "before", F.max)


def min_overall(value: Column | str) -> WindowAggregate:
    """The minimum over the whole group."""
    return WindowAggregate(value, "overall", F.min)


def sum_before(value: Column | str) -> WindowAggregate:
    """The sum of the preceding values; 0 for the first row."""
    return WindowAggregate(value, "before", F.sum, empty=0)


def sum_after(value: Column | str) -> WindowAggregate:
    """The sum of the following values; 0 for the last row."""
    return WindowAggregate(value, "after", F.sum, empty=0)


def sum_overall(value: Column | str) -> WindowAggregate:
    """The sum over the whole group."""
    return WindowAggregate(value, "overall", F.sum)


def product_before(value: Column | str) -> WindowAggregate:
    """The product of the preceding values; 1 for the first row."""
    return WindowAggregate(value, "before", product, empty=1)


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column | str,
    /,
    *,
    in_place: bool = False,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one window column per keyword argument, partitioned by ``keys`` and ordered by ``order``.

    ``order`` must be non-null and unique within a group, and ``block`` must be non-decreasing in
    ``order``. If ``block`` is a column name, the result is partitioned by the keys and that
    column, so further work within the blocks needs no shuffle. Set ``in_place`` if the input is
    already partitioned that way; only the per-block aggregates are then shuffled.
    """
    if isinstance(block, Column):
        with_block = rows.withColumn("_block", block)
        return with_window_columns(
            with_block, keys, order, "_block", **aggregates
        ).drop("_block")

    window_args = keys, order, block
    with_inputs = rows.withColumns(
        {name: as_column(agg.value) for name, agg in aggregates.items()}
    )
    seed_rows = with_inputs.groupBy(*keys, block).agg(
        *(
            agg.inherited(col(name), *window_args).alias(name)
            for name, agg in aggregates.items()
        )
    )
    if in_place:
        # A union preserves partitioning when both inputs are partitioned the same way.
        seed_rows = seed_rows.repartition(*keys, block)
    result_cols = {
        name: agg.finished(col(name), *window_args) for name, agg in aggregates.items()
    }
    seeded = with_inputs.unionByName(seed_rows, allowMissingColumns=True)
    return seeded.withColumns(result_cols).where(col(order).isNotNull())


def with_time_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    /,
    *,
    in_place: bool = False,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Apply ``with_window_columns`` in daily blocks to rows unique by ``keys`` and ``fetched_at``.

    Set ``in_place`` if the input is already partitioned by the keys and a ``day`` column holding
    the date of ``fetched_at``.
    """
    day = "day" if in_place else to_utc_date()
    return with_window_columns(
        rows, keys, "fetched_at", day, in_place=in_place, **aggregates
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, /, **aggregates: WindowAggregate
) -> DataFrame:
    """Add ``*_overall`` aggregates to each row. They need no ordering, so blocks are hash buckets."""
    salt = pmod(xxhash64(salt_by), lit(get_bucket_count(rows.sparkSession)))
    return with_window_columns(rows, keys, salt_by, salt, **aggregates)
