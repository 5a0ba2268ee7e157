"""Skew-tolerant window functions over ordered groups.

A standard window sorts each group in a single task. Here, groups with hot keys are instead
range-partitioned into slices. The window runs within each slice, and the state carried between slices
(a row count, the adjacent value) is computed from one summary row per slice. All other groups use a
standard window with a single shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tremorlake.functions import ColumnOrName, as_column
from tremorlake.operators.skew import (
    SHARES_PER_PARTITION,
    estimate_group_sizes,
    key_hash,
    max_group_rows,
)
from tremorlake.scratch import materialize
from tremorlake.session import get_shuffle_partitions

_GROUP = "_group"
_SLICE = "_slice"
_POSITION = "_position"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed slice by slice.

    `summary` aggregates a slice. `carry` computes the state a slice needs from the other slices, using
    a window over the group's summaries. `value` combines that state with a window over the rows.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    value: Callable[[Column, WindowSpec], Column]


def running_sum(column: ColumnOrName) -> Scan:
    """Return the cumulative sum of a non-null integer column, including the current row."""
    return Scan(
        F.sum(column),
        lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda carry, window: F.sum(column).over(window.rowsBetween(*_CUMULATIVE_FRAME))
        + F.coalesce(carry, F.lit(0)),
    )


def row_number() -> Scan:
    return running_sum(F.lit(1))


def group_sum(column: ColumnOrName) -> Scan:
    """Return the sum over all rows in the group."""
    return Scan(
        F.sum(column),
        lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        lambda carry, window: F.coalesce(
            carry, F.sum(column).over(window.rowsBetween(*_UNBOUNDED_FRAME))
        ),
    )


def _neighbour_scan(
    func_name: str, column: ColumnOrName, boundary_agg: Callable[..., Column]
) -> Scan:
    return Scan(
        boundary_agg(column, _POSITION),
        lambda summary, window: F.call_function(func_name, summary).over(window),
        lambda carry, window: F.call_function(
            func_name, as_column(column), F.lit(1), carry
        ).over(window),
    )


def lag(column: ColumnOrName) -> Scan:
    return _neighbour_scan("lag", column, F.max_by)


def lead(column: ColumnOrName) -> Scan:
    return _neighbour_scan("lead", column, F.min_by)


def previous_non_null(column: ColumnOrName) -> Scan:
    """Return the last non-null value before the current row."""
    column = as_column(column)
    return Scan(
        F.max_by(column, F.when(column.isNotNull(), F.col(_POSITION))),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda carry, window: F.coalesce(
            F.last(column, ignorenulls=True).over(
                window.rowsBetween(*_PRECEDING_FRAME)
            ),
            carry,
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped and ordered rows that support repeated scans. Create with `ordered_groups`."""

    _window: WindowSpec
    _whole: DataFrame
    _sliced: DataFrame | None

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan."""
        no_carry = F.lit(None)
        unsliced_df = self._whole.withColumns(
            {name: scan.value(no_carry, self._window) for name, scan in scans.items()}
        )
        sliced_df = None if self._sliced is None else _scan_slices(self._sliced, scans)
        return replace(self, _whole=unsliced_df, _sliced=sliced_df)

    def where(self, condition: Column | str) -> OrderedGroups:
        sliced_df = None if self._sliced is None else self._sliced.where(condition)
        return replace(self, _whole=self._whole.where(condition), _sliced=sliced_df)

    def rows(self) -> DataFrame:
        if self._sliced is None:
            return self._whole
        return self._whole.unionByName(self._sliced.drop(_GROUP, _SLICE, _POSITION))


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    row_count: int | None = None,
) -> OrderedGroups:
    """Group `df` by `keys` (including null keys) and order each group. `df` is evaluated more than once.

    If `row_count` is given, a group is sliced as soon as it exceeds the average shuffle partition size.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    max_rows = max_group_rows(df.sparkSession)
    if row_count:
        max_rows = min(
            max_rows, math.ceil(row_count / get_shuffle_partitions(df.sparkSession))
        )
    hot_sizes = estimate_group_sizes(df, keys, max_rows).hot
    if not hot_sizes:
        return OrderedGroups(window, df, None)
    # Create several slices per required task so that hash partitioning distributes them evenly.
    num_slices = SHARES_PER_PARTITION * min(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(sum(hot_sizes.values()) / max_rows),
    )
    is_hot = key_hash(keys).isin(list(hot_sizes))
    return OrderedGroups(
        window, df.where(~is_hot), _slice(df.where(is_hot), keys, order_by, num_slices)
    )


def _slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    num_slices: int,
) -> DataFrame:
    # Break ties on the input partition ID so that even exact duplicates are spread across slices,
    # and the assignment stays the same when a task is retried.
    return (
        df.withColumn(_SLICE, F.spark_partition_id())
        .repartitionByRange(num_slices, *keys, *order_by, _SLICE)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                _GROUP: F.struct(*keys),
                _SLICE: F.spark_partition_id(),
                _POSITION: F.monotonically_increasing_id(),
            }
        )
    )


def _scan_slices(sliced_df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
    # Materialize so that the summaries and the window see the same slice IDs and row positions.
    sliced_df = materialize(sliced_df)
    slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    row_window = Window.partitionBy(_GROUP, _SLICE).orderBy(_POSITION)
    carry_cols = {name: f"_carry_{name}" for name in scans}
    carry_df = (
        sliced_df.groupBy(_GROUP, _SLICE)
        .agg(*[scan.summary.alias(carry_cols[name]) for name, scan in scans.items()])
        .withColumns(
            {
                carry_cols[name]: scan.carry(F.col(carry_cols[name]), slice_window)
                for name, scan in scans.items()
            }
        )
    )
    # Safe to broadcast: one row per hot key plus one per slice boundary, at most eight per shuffle partition.
    return (
        sliced_df.join(F.broadcast(carry_df), [_GROUP, _SLICE])
        .withColumns(
            {
                name: scan.value(F.col(carry_cols[name]), row_window)
                for name, scan in scans.items()
            }
        )
        .drop(*carry_cols.values())
    )
