"""Exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.ordered import group_sum, ordered_groups, running_sum
from tremorlake.scratch import materialize


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, *, repetitive: bool = True
) -> DataFrame:
    """Rank each group's non-null values in ascending order, for aggregation with `value_at`.

    Each row represents `copies` equal values, `last_rank` is the 1-based rank of the last of them, and
    `total` is the group's value count. `repetitive` pre-aggregates equal values, which is only worth the shuffle
    when duplicates are common. Unlike Spark's exact `percentile`, this does not need a group to fit in one task.
    """
    values_df = df.where(F.col(value_col).isNotNull()).select(
        *keys, value_col, F.lit(1).alias("copies")
    )
    if repetitive:
        values_df = values_df.groupBy(*keys, value_col).agg(
            F.count("*").alias("copies")
        )
    return (
        ordered_groups(materialize(values_df), keys, [value_col])
        .scan(last_rank=running_sum("copies"), total=group_sum("copies"))
        .rows()
    )


def value_at(value_col: str, rank: Column) -> Column:
    """Aggregate `value_ranks` output to the value at `rank`, which may reference `total`."""
    return F.min(F.when(F.col("last_rank") >= rank, F.col(value_col)))


def nearest_rank(value_col: str, percent: int) -> Column:
    """Aggregate `value_ranks` output to the smallest value with at least `percent`% of rows at or below it."""
    return value_at(value_col, F.expr(f"(total * {percent} + 99) div 100"))


def median(value_col: str) -> Column:
    """Aggregate `value_ranks` output to the median, averaging the two middle values for an even count."""
    return (
        value_at(value_col, F.expr("(total + 1) div 2")) / 2
        + value_at(value_col, F.expr("total div 2 + 1")) / 2
    )
