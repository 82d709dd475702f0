"""Distributed row numbering, running sums and order statistics.

A window function processes each group in a single task. These operators instead range-partition
the rows, compute within each partition, and add an offset for the preceding partitions, so they
scale even when one group is the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    percentile_approx,
    sort_array,
    when,
)

from neighborframe.operators.keyed import null_safe_join
from neighborframe.operators.small import broadcast_if_small
from neighborframe.sources.shared import checkpoint_df

SORTABLE_VALUES = 200_000
_SKETCH_ACCURACY = 10_000


def with_row_index(
    df: DataFrame, order_by: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, zero-based ``row_idx`` per group, and the group size ``group_rows``.

    ``order_by`` must be unique within each group.
    """
    partitioned_df, by = _range_partition(df, by, order_by)
    range_stats = partitioned_df.groupBy(*by, "_range").agg(
        expr("count(*) AS rows"), expr("min(_serial) AS first")
    )
    offsets = range_stats.select(
        *by,
        "_range",
        (_sum_preceding_ranges("rows", by) - col("first")).alias("_shift"),
        F.sum("rows").over(Window.partitionBy(*by)).alias("group_rows"),
    )
    return null_safe_join(
        partitioned_df, broadcast_if_small(offsets), [*by, "_range"]
    ).select(*df.columns, expr("_serial + _shift AS row_idx"), "group_rows")


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[str | Column],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running sum ``running_<c>`` and group total ``total_<c>`` per column."""
    partitioned_df, by = _range_partition(df, by, order_by)
    range_sums = partitioned_df.groupBy(*by, "_range").agg(
        *(expr(f"sum({c}) AS {c}") for c in columns)
    )
    offsets = range_sums.select(
        *by,
        "_range",
        *(_sum_preceding_ranges(c, by).alias(f"_before_{c}") for c in columns),
        *(F.sum(c).over(Window.partitionBy(*by)).alias(f"total_{c}") for c in columns),
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return null_safe_join(
        partitioned_df, broadcast_if_small(offsets), [*by, "_range"]
    ).select(
        *df.columns,
        *(
            (F.sum(c).over(running_window) + col(f"_before_{c}")).alias(f"running_{c}")
            for c in columns
        ),
        *(f"total_{c}" for c in columns),
    )


def _range_partition(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column]
) -> tuple[DataFrame, Sequence[str]]:
    """Return the sorted rows and the grouping keys.

    Adds the partition id ``_range`` and ``_serial``, which is consecutive within a partition.
    """
    sorted_df = df.orderBy(*by, *order_by).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    if not by:
        sorted_df = sorted_df.withColumn("_one_group", lit(0))
        by = ["_one_group"]
    # Range bounds are resampled every time the sort runs, so checkpoint to keep them stable.
    return checkpoint_df(sorted_df), by


def _sum_preceding_ranges(column: str, by: Sequence[str]) -> Column:
    """Sum ``column`` over a group's preceding ranges. The window has only one row per range."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(preceding_window), lit(0))


class RankQuery(NamedTuple):
    """A query for the zero-based rank ``position`` among the ``size`` non-null values of ``of``."""

    of: Column
    position: int
    size: int


def compute_order_statistics(df: DataFrame, queries: Sequence[RankQuery]) -> list[Any]:
    """Compute exact order statistics without a full sort; out-of-range positions yield None.

    A quantile sketch picks two pivots around each position and exact counts verify them. Each
    iteration shrinks the search interval more than a thousandfold, until it is small enough to sort.
    """
    intervals = [
        _SearchInterval(query.of, query.position, 0, query.size) for query in queries
    ]
    while large_intervals := [
        iv for iv in intervals if iv.is_open and iv.end - iv.start > SORTABLE_VALUES
    ]:
        pivot_pairs = df.agg(
            *(interval.pivots() for interval in large_intervals)
        ).first()
        candidates = [
            (interval, pivot)
            for interval, pair in zip(large_intervals, pivot_pairs)
            for pivot in pair
        ]
        counts = df.agg(
            *(interval.counts_around(pivot) for interval, pivot in candidates)
        ).first()
        for (interval, pivot), (below, at_or_below) in zip(candidates, counts):
            interval.narrow(pivot, below, at_or_below)
    if small_intervals := [interval for interval in intervals if interval.is_open]:
        for interval, value in zip(
            small_intervals,
            df.agg(*(iv.sorted_value() for iv in small_intervals)).first(),
        ):
            interval.value = value
    return [interval.value for interval in intervals]


@dataclass
class _SearchInterval:
    """Positions in ``[start, end)`` hold the values strictly between ``low`` and ``high``."""

    of: Column
    position: int
    start: int
    end: int
    low: Any = None
    high: Any = None
    value: Any = None

    @property
    def is_open(self) -> bool:
        return self.value is None and self.start <= self.position < self.end

    def pivots(self) -> Column:
        quantile = (self.position - self.start) / (self.end - self.start)
        margin = 3 / _SKETCH_ACCURACY
        quantile_bounds = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
        return percentile_approx(self._inside(), quantile_bounds, _SKETCH_ACCURACY)

    def counts_around(self, pivot: Any) -> Column:
        return array(count_if(self.of < pivot), count_if(self.of <= pivot))

    def narrow(self, pivot: Any, below: int, at_or_below: int) -> None:
        if below <= self.position < at_or_below:
            self.value = pivot
        elif self.position < below <= self.end:
            self.high, self.end = pivot, below
        elif self.start <= at_or_below <= self.position:
            self.low, self.start = pivot, at_or_below

    def sorted_value(self) -> Column:
        return sort_array(collect_list(self._inside()))[self.position - self.start]

    def _inside(self) -> Column:
        above_low = self.of if self.low is None else when(self.of > self.low, self.of)
        return above_low if self.high is None else when(self.of < self.high, above_low)
