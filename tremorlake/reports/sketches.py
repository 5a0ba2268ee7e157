"""Approximate aggregations using mergeable sketches, which shuffle kilobytes per task regardless of table size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.attributes import magnitude_band
from tremorlake.functions.times import epoch_ms_to_date, year_month

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000
PERCENTILES = (10, 50, 90, 99)
# Tracking 3000 items bounds each item's count error at 0.09% of the total row count.
MAX_TRACKED_ITEMS = 3000
MIN_FREQUENT_SHARE = 0.003

# Merge sketches in two stages so that no single task receives a sketch from every input task.
_NUM_MERGE_GROUPS = 64


def _merge_group_column() -> Column:
    return (F.spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")


def estimate_distinct_counts(raw_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids and places per month, with an 'unknown' bucket and an 'all' total."""
    aliases = {"id": "distinct_events", "place": "distinct_places"}
    month_label = F.coalesce(year_month("month"), F.lit("unknown"))
    # Hash the values first: the sketch ignores empty strings, which must count as a distinct value here.
    hashes = {
        name: F.expr(f"if({name} IS NULL, NULL, xxhash64({name}))") for name in aliases
    }
    return (
        raw_df.select(
            F.trunc(epoch_ms_to_date("time"), "month").alias("month"),
            _merge_group_column(),
            *aliases,
        )
        .groupBy("month", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            *[F.hll_sketch_agg(hashes[name], HLL_BITS).alias(name) for name in aliases],
        )
        .withColumn("year_month", F.explode(F.array(month_label, F.lit("all"))))
        .groupBy("year_month")
        .agg(
            F.sum("rows").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(alias)
                for name, alias in aliases.items()
            ],
        )
    )


def estimate_depth_quantiles(events_df: DataFrame) -> DataFrame:
    """Estimate depth percentiles per magnitude band. Each is an observed depth in the band, not interpolated."""
    quantiles = F.percentile_approx(
        "depth", [percentile / 100 for percentile in PERCENTILES], RANK_ACCURACY
    )
    return (
        events_df.where("depth IS NOT NULL")
        .groupBy(magnitude_band().alias("magnitude_band"))
        .agg(F.count("*").alias("events"), quantiles.alias("depths"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "depths")).alias(
                "percentile", "depth_km"
            ),
        )
        .select("magnitude_band", "percentile", "events", "depth_km")
    )


def estimate_frequent_places(raw_df: DataFrame) -> DataFrame:
    """Return places estimated to account for at least `MIN_FREQUENT_SHARE` of rows with a non-null place."""
    top_k = int(2 / MIN_FREQUENT_SHARE)
    return (
        raw_df.where("place IS NOT NULL")
        .select("place", _merge_group_column())
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(place, {MAX_TRACKED_ITEMS}) AS sketch"),
        )
        # A constant key yields one group, or none for empty input: Spark can't estimate after combining zero sketches.
        .groupBy(F.expr("merge_group IS NULL"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (place, estimated_rows)",
            "total_rows",
        )
        .where(F.col("estimated_rows") >= MIN_FREQUENT_SHARE * F.col("total_rows"))
    )
