"""Event aggregations over the star schema's dimensions.

Each report takes current events as raw rows and derives only the attributes it needs, avoiding the
hashing and joins of the full star schema. All window functions run over rows already aggregated
by calendar day, month, band or country, so window size does not grow with the event count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions import attributes
from tremorlake.functions.times import (
    epoch_ms_to_date,
    epoch_ms_to_timestamp,
    year_month,
)
from tremorlake.models.dimensions import dim_date, in_calendar
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.latest import top_rows
from tremorlake.places.gazetteer import with_country

WIDE_COLUMNS = (
    *("event_id", "event_timestamp", "magnitude", "depth_in_km"),
    *("year_month", "day_name", "is_weekend"),
    *("location", "region", "country", "lat_hemisphere", "lon_hemisphere"),
    *("event_type", "magnitude_type_desc", "magnitude_band"),
    *(
        "pager_alert_level",
        "pager_alert_rank",
        "reviewed_by_human_flag",
        "tsunami_flag",
    ),
)

_FELT_REPORTS_EXPR = "sum(greatest(felt, 0)) AS felt_reports"


def aggregate_monthly_bands(events: DataFrame) -> DataFrame:
    """Count events per month and magnitude band, with each band's share and month-over-month change."""
    monthly_counts = (
        events.withColumn("day", epoch_ms_to_date("time"))
        .where(in_calendar("day"))
        .groupBy(
            F.trunc("day", "month").alias("month"),
            attributes.magnitude_band().alias("magnitude_band"),
        )
        .agg(
            F.count("*").alias("events"),
            F.avg("mag").alias("mean_mag"),
            F.max("mag").alias("max_mag"),
        )
    )
    month_index = F.expr("12 * year(month) + month(month)")
    previous_month_window = (
        Window.partitionBy("magnitude_band").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_counts.select(
        year_month("month").alias("year_month"),
        "magnitude_band",
        "events",
        "mean_mag",
        "max_mag",
        (F.col("events") / F.sum("events").over(Window.partitionBy("month"))).alias(
            "month_share"
        ),
        (
            F.col("events")
            - F.coalesce(F.sum("events").over(previous_month_window), F.lit(0))
        ).alias("event_change"),
    )


def rank_countries(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank countries by event count, with impact metrics. Events without a country get an unranked row."""
    country_totals = (
        with_country(events, countries)
        .groupBy("country")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("mag") >= attributes.MAGNITUDE_BANDS["Strong"]).alias(
                "strong_events"
            ),
            F.count_distinct("place").alias("places"),
            F.max("mag").alias("max_mag"),
            F.expr(_FELT_REPORTS_EXPR),
        )
    )
    has_country = F.col("country").isNotNull()
    rank = F.rank().over(Window.partitionBy(has_country).orderBy(F.desc("events")))
    return country_totals.withColumn("activity_rank", F.when(has_country, rank))


def summarize_alert_impact(events: DataFrame) -> DataFrame:
    """Aggregate shaking intensity, felt reports and significance by alert severity and magnitude band."""
    return events.groupBy(
        attributes.alert_rank().alias("pager_alert_rank"),
        attributes.magnitude_band().alias("magnitude_band"),
    ).agg(
        F.count("*").alias("events"),
        F.expr("count_if(tsunami = 1) AS tsunami_events"),
        F.expr("count_if(felt > 0) AS felt_events"),
        F.expr(_FELT_REPORTS_EXPR),
        F.avg("mmi").alias("mean_mmi"),
        F.avg("sig").alias("mean_significance"),
        F.max("cdi").alias("max_cdi"),
    )


def build_daily_series(events: DataFrame) -> DataFrame:
    """Return one row per calendar day, with rolling seven-day and year-to-date event totals."""
    daily_counts = events.groupBy(epoch_ms_to_date("time").alias("date_key")).agg(
        F.count("*").alias("events"), F.max("mag").alias("max_mag")
    )
    date_spine = dim_date(events.sparkSession).select("date_key", "is_weekend")
    return (
        date_spine.join(daily_counts, "date_key", "left")
        .fillna({"events": 0})
        .withColumn(
            "events_7d",
            F.sum("events").over(Window.orderBy("date_key").rowsBetween(-6, 0)),
        )
        .withColumn(
            "events_ytd",
            F.sum("events").over(
                Window.partitionBy(F.year("date_key")).orderBy("date_key")
            ),
        )
    )


def build_hemisphere_cube(events: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate events by band and the hemispheres of their current place record, with all subtotals."""
    hemisphere_columns = attributes.hemisphere_attributes()
    dimensions = [*hemisphere_columns, "magnitude_band"]
    enriched_events = lookup_join(
        events.select(
            "place", "mag", "depth", attributes.magnitude_band().alias("magnitude_band")
        ),
        places.withColumns(hemisphere_columns).select("place", *hemisphere_columns),
        ["place"],
    )
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    base_aggregates = enriched_events.groupBy(*dimensions).agg(
        F.count("*").alias("events"),
        F.sum("mag").alias("mag_sum"),
        F.count("mag").alias("mags"),
        F.max("depth").alias("max_depth_km"),
    )
    return (
        base_aggregates.fillna("unknown", dimensions)
        .cube(*dimensions)
        .agg(
            F.sum("events").alias("events"),
            F.expr("try_divide(sum(mag_sum), sum(mags)) AS mean_mag"),
            F.max("max_depth_km").alias("max_depth_km"),
        )
        .fillna("all", dimensions)
    )


def get_strongest_events(
    events: DataFrame, countries: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` strongest events per country and calendar year, excluding implausible magnitudes."""
    event_date = epoch_ms_to_date("time")
    valid_events = events.where(
        attributes.is_plausible_magnitude() & in_calendar(event_date)
    ).withColumn("year", F.year(event_date))
    sort_order = [F.desc("mag"), "time", "id"]
    return top_rows(
        with_country(valid_events, countries),
        ["country", "year"],
        sort_order,
        top_n,
        "event_rank",
    ).select(
        "country",
        "year",
        "event_rank",
        F.col("id").alias("event_id"),
        F.col("mag").alias("magnitude"),
        F.col("place").alias("location"),
        epoch_ms_to_timestamp("time").alias("event_timestamp"),
    )
