"""Skew-tolerant window functions over ordered groups of any size.

A Spark window processes a whole group in one task, so hot groups are range-partitioned into
consecutive slices. Each slice is processed independently, and a one-row summary per slice
propagates lag values and running sums across slice boundaries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from airside.distributed.skew import (
    estimate_group_sizes,
    spread,
    shuffle_partition_count,
)
from airside.sources.scratch import materialize

_SLICE = "_slice"


class GroupWindows:
    """Window operations on groups that each fit in a single task."""

    def __init__(self, keys: list[str], order: list[str]):
        self.keys = keys
        self.order = order
        self._window = Window.partitionBy(*keys).orderBy(*order)

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add a ``previous`` struct of ``columns`` lagged by one row; null on the first row."""
        return rows.withColumn("previous", lag(struct(*columns)).over(self._window))

    def with_running_sums(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add running sums within each group. The values must be non-null."""
        window = self._window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumns(
            {name: F.sum(v).over(window) for name, v in values.items()}
        )

    def with_totals(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the group totals to each row."""
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: F.sum(v).over(window) for name, v in values.items()}
        )


class SlicedGroupWindows(GroupWindows):
    """Window operations on hot groups that have been range-partitioned into slices.

    Summaries are broadcast: there is at most one row per shuffle partition and hot group.
    """

    def __init__(self, keys: list[str], order: list[str]):
        super().__init__(keys, order)
        self._slice_keys = [*keys, _SLICE]
        self._within = GroupWindows(self._slice_keys, order)
        self._across = GroupWindows(keys, [_SLICE])

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        last_row = max_by(struct(*columns), struct(*self.order)).alias("last")
        slice_ends = self._across.with_previous(
            rows.groupBy(self._slice_keys).agg(last_row), "last"
        )
        boundary_rows = slice_ends.select(
            *self._slice_keys, col("previous.last").alias("_carried")
        )
        return (
            self._within.with_previous(rows, *columns)
            .join(broadcast(boundary_rows), self._slice_keys)
            .withColumn("previous", coalesce("previous", "_carried"))
            .drop("_carried")
        )

    def with_running_sums(self, rows: DataFrame, **values: Column) -> DataFrame:
        sum_cols = {name: col(f"_own_{name}") for name in values}
        slice_sums = rows.groupBy(self._slice_keys).agg(
            *(F.sum(value).alias(f"_own_{name}") for name, value in values.items())
        )
        offsets = self._across.with_running_sums(slice_sums, **sum_cols).select(
            *self._slice_keys,
            *((col(n) - sum_cols[n]).alias(f"_earlier_{n}") for n in values),
        )
        return (
            self._within.with_running_sums(rows, **values)
            .join(broadcast(offsets), self._slice_keys)
            .withColumns({name: col(name) + col(f"_earlier_{name}") for name in values})
            .drop(*(f"_earlier_{name}" for name in values))
        )

    def with_totals(self, rows: DataFrame, **values: Column) -> DataFrame:
        totals = rows.groupBy(self.keys).agg(
            *(F.sum(v).alias(n) for n, v in values.items())
        )
        return rows.join(broadcast(totals), self.keys)


def apply_over_ordered_groups(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    transform: Callable[[DataFrame, GroupWindows], DataFrame],
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to distinct rows, grouped by non-null ``keys`` and sorted by ``order``.

    ``keys`` and ``order`` together must uniquely identify each distinct row. ``transform`` must use
    the supplied ``GroupWindows`` for its window operations and keep all columns until they are
    done. If the rows were filtered from ``source``, hot groups are detected on ``source`` instead,
    which only requires reading the key columns.
    """
    is_hot, row_count = estimate_group_sizes(rows if source is None else source, keys)
    non_hot_rows = rows if is_hot is None else rows.filter(~is_hot)
    # These groups are not skewed, so deduplication and the windows can share one shuffle.
    result = transform(
        spread(non_hot_rows, keys, row_count).distinct(), GroupWindows(keys, order)
    )
    if is_hot is None:
        return result
    return result.unionByName(
        _apply_over_slices(rows.filter(is_hot), keys, order, transform)
    )


def add_row_numbers(rows: DataFrame, order: list[str], output_col: str) -> DataFrame:
    """Number the distinct rows from 1, in parallel. ``order`` must uniquely identify each one."""

    def number_rows(sliced: DataFrame, windows: GroupWindows) -> DataFrame:
        return windows.with_running_sums(sliced, **{output_col: lit(1)})

    return _apply_over_slices(
        rows.withColumn("_all", lit(0)), ["_all"], order, number_rows
    ).drop("_all")


def _apply_over_slices(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    transform: Callable[..., DataFrame],
) -> DataFrame:
    partitioned = rows.distinct().repartitionByRange(
        shuffle_partition_count(rows), *keys, *order
    )
    # Range boundaries come from a random sample, so materialize the slices to keep them stable.
    slices = materialize(partitioned.withColumn(_SLICE, spark_partition_id()), "slices")
    return transform(slices, SlicedGroupWindows(keys, order)).drop(_SLICE)
