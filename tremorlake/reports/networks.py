"""Data quality and product coverage metrics for the reporting networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.attributes import magnitude_band
from tremorlake.functions.text import normalize_name, distinct_list_items
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.quantiles import median, value_ranks
from tremorlake.scratch import materialize

POORLY_LOCATED_CONDITION = "gap > 180 OR nst < 10"
_MEDIAN_ALIASES = {
    "nst": "median_stations",
    "gap": "median_gap_deg",
    "rms": "median_rms_sec",
    "dmin": "median_dmin_deg",
}


def build_network_scorecard(events_df: DataFrame) -> DataFrame:
    """Compute each network's review rate and exact medians of its location quality measures."""
    # Unpivot the two binary flags together with the four numeric measures to scan the events only once.
    measures = {
        **{name: name for name in _MEDIAN_ALIASES},
        "reviewed": "if(lower(status) = 'reviewed', 1, 0)",
        "poor": f"if({POORLY_LOCATED_CONDITION}, 1, 0)",
    }
    stack_args = ", ".join(
        f"'{name}', CAST({expr} AS double)" for name, expr in measures.items()
    )
    long_df = events_df.select(
        normalize_name("net").alias("network"),
        F.expr(f"stack({len(measures)}, {stack_args}) AS (measure, value)"),
    )
    stats_df = (
        value_ranks(long_df, ["network", "measure"], "value")
        .groupBy("network", "measure")
        .agg(
            median("value").alias("median"),
            F.max("total").alias("total"),
            F.expr("sum(value * copies) AS sum"),
        )
    )

    def pivot_measure(measure: str, stat_sql: str) -> Column:
        return F.expr(f"max(if(measure = '{measure}', {stat_sql}, NULL))")

    return stats_df.groupBy("network").agg(
        pivot_measure("reviewed", "total").alias("events"),
        pivot_measure("reviewed", "sum / total").alias("reviewed_share"),
        *[
            pivot_measure(measure, "median").alias(alias)
            for measure, alias in _MEDIAN_ALIASES.items()
        ],
        pivot_measure("poor", "sum").cast("bigint").alias("poorly_located"),
    )


def summarize_product_usage(events_df: DataFrame) -> DataFrame:
    """Count events and distinct networks per magnitude band and product."""
    # Append an empty-string sentinel product to every event; its count gives the band's total.
    products = F.array_append(distinct_list_items(F.coalesce("types", F.lit(""))), "")
    counts_df = materialize(
        events_df.groupBy(magnitude_band().alias("magnitude_band"), "net", "types")
        .count()
        .withColumn("product", F.explode(products))
        .groupBy("magnitude_band", "product")
        .agg(F.sum("count").alias("events"), F.count_distinct("net").alias("networks"))
    )
    band_totals_df = F.broadcast(
        counts_df.where("product = ''").selectExpr(
            "magnitude_band", "events AS band_events"
        )
    )
    return lookup_join(
        counts_df.where("product != ''"), band_totals_df, ["magnitude_band"]
    ).selectExpr(
        "magnitude_band",
        "product",
        "events",
        "events / band_events AS band_share",
        "networks",
    )
