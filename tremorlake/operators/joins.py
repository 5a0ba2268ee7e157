"""Joins between a batch and a much larger table, and lookup joins on skewed keys.

Nothing here forces a broadcast. Spark broadcasts a side only if its size is within
`spark.sql.autoBroadcastJoinThreshold`, and each join is also designed to work as a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PUSHDOWN_KEYS = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per key, using null-safe equality.

    If the lookup is too large to broadcast, the null-safe keys force a separate shuffle on each side,
    even if `lookup_df` was just grouped by these keys. That plan lets adaptive query execution (AQE)
    split the skewed partitions of `df` across tasks.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Use after `explode`, since Spark's size estimate ignores the added rows."""
    return df.hint("merge")


def filter_to_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `stored_df` rows whose key is in `batch_df`. For a small batch, filtering runs in the scan stage."""
    return lookup_join(stored_df, batch_df.select(*keys).distinct(), keys, "left_semi")


def push_down_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter `stored_df` to the batch's `key` values if there are at most `MAX_PUSHDOWN_KEYS` of them.

    The values are pushed down as literals, so the Parquet reader can skip files and pages that can't
    match. Larger batches leave `stored_df` unfiltered, since their size justifies scanning the column.
    """
    key_values = [
        value
        for (value,) in batch_df.select(key).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(key_values) > MAX_PUSHDOWN_KEYS:
        return stored_df
    in_batch = F.col(key).isin([value for value in key_values if value is not None])
    return stored_df.where(in_batch | F.isnull(key) if None in key_values else in_batch)


def _existing_keys(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Spark pushes the join below the `distinct` if it can broadcast the batch's keys. So a small batch
    # never shuffles the large table, and a large batch shuffles a hot key only once per task.
    return filter_to_batch_keys(stored_df.select(*keys).distinct(), batch_df, keys)


def flag_existing_keys(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add `flag_column`, indicating whether the row's key exists in `stored_df`. The comparison is null-safe."""
    existing_keys_df = _existing_keys(batch_df, stored_df, keys).withColumn(
        flag_column, F.lit(True)
    )
    return lookup_join(batch_df, existing_keys_df, keys).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def filter_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, key: str, *, strict: bool = False
) -> DataFrame:
    """Return the `batch_df` rows, including duplicates, whose key is non-null and not in `stored_df`.

    `strict` applies the three-valued logic of SQL's NOT IN instead, without having to broadcast
    `stored_df`: all rows are returned if it is empty, and none if it contains a null key.
    """
    if strict:
        total_count, non_null_count = stored_df.agg(F.count("*"), F.count(key)).first()
        if total_count == 0:
            return batch_df
        if non_null_count < total_count:
            return batch_df.limit(0)
    non_null_df = batch_df.where(F.col(key).isNotNull())
    return lookup_join(
        non_null_df, _existing_keys(non_null_df, stored_df, [key]), [key], "left_anti"
    )
