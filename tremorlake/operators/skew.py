"""Data skew detection: find hot keys with too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.session import get_shuffle_partitions

TASK_ROWS_SETTING = "spark.tremorlake.maxRowsPerGroup"
DEFAULT_TASK_ROWS = 100_000

# A hot key accounts for at least a quarter of an average shuffle partition's work, which caps the hot key count.
SHARES_PER_PARTITION = 4
# Whether a group's processing cost scales with its row count or its pair count.
Work = Literal["rows", "pairs"]

_MIN_SAMPLE_HITS = 200


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys)


@dataclass(frozen=True)
class GroupSizes:
    """Group size estimates, used only for planning. Every row is still processed and results are unaffected.

    `hot` maps `key_hash` to row count for the groups large enough to cause straggler tasks.
    `crowding` is the number of other rows in the same group, averaged over all rows.
    """

    hot: dict[int, int]
    crowding: float


def estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], min_hot_rows: int, work: Work = "rows"
) -> GroupSizes:
    """Estimate group sizes by sampling the key columns. Groups estimated below `min_hot_rows` are never hot."""
    max_hot_keys = SHARES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _MIN_SAMPLE_HITS / min_hot_rows)
    # Every group contributes to a grand total under the null key; large groups are also counted under their own key.
    rollup_key_expr = f"explode(if(hits >= {min_hot_rows * fraction}, array(NULL, key), array(NULL))) AS key"
    top_groups = (
        df.select(key_hash(keys).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .agg(F.count("*").alias("hits"))
        .selectExpr("hits", rollup_key_expr)
        .groupBy("key")
        .agg(F.sum("hits").alias("rows"), F.expr("sum(hits * (hits - 1D)) AS pairs"))
        .orderBy(F.desc("rows"), F.asc_nulls_first("key"))
        .take(1 + max_hot_keys)
    )
    if not top_groups:
        return GroupSizes({}, 0.0)
    total, *groups = top_groups
    hot_sizes = {
        group.key: int(group.rows / fraction)
        for group in groups
        if group[work] * max_hot_keys >= total[work]
    }
    return GroupSizes(hot_sizes, total.pairs / total.rows / fraction)
