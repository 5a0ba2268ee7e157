"""Top-N rows per group and deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions import ColumnOrName
from tremorlake.operators import bloom

# Caps the Bloom filter at 4 MB, enough for two million duplicated keys. Exceeding that only shuffles more rows.
_FILTER_BLOCKS = 1 << 16


def top_rows(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first `count` rows of each group, with their row number in the column `rank`.

    Spark also applies small row number limits before the shuffle (WindowGroupLimit), so a
    hot key shuffles at most `count` rows per input task, regardless of its size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).where(f"{rank} <= {count}")


def latest_rows(
    rows: DataFrame, keys: Sequence[ColumnOrName], recency_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `recency_columns`. Nulls sort as oldest, and null is a valid key."""
    return top_rows(
        rows, keys, [F.desc_nulls_last(name) for name in recency_columns], 1, "_rank"
    ).drop("_rank")


def latest_rows_mostly_unique(
    rows: DataFrame, key: str, recency_columns: Sequence[str]
) -> DataFrame:
    """Like `latest_rows`, but optimized for wide, materialized tables: rows with unique keys are rarely shuffled.

    A key-only pass builds a Bloom filter of duplicated keys, and only possible matches and null keys are ranked.
    `rows` is read three times, so it must be deterministic.
    """
    bloom_df = bloom.build_bloom_filter(
        rows.groupBy(key).count().where("count > 1"), key, _FILTER_BLOCKS
    )
    flagged_df = bloom.might_contain(
        rows, key, F.broadcast(bloom_df), _FILTER_BLOCKS, "_repeats"
    )
    needs_dedup = F.col("_repeats") | F.isnull(key)
    unique_df, candidates_df = (
        flagged_df.where(condition).drop("_repeats")
        for condition in (~needs_dedup, needs_dedup)
    )
    return unique_df.unionByName(latest_rows(candidates_df, [key], recency_columns))
