"""Report queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.models.events import (
    current_events,
    current_places,
    current_events_with_id,
)
from tremorlake.models.fact import fact_seismic_event
from tremorlake.models.marts import (
    DIMENSION_ATTRIBUTES,
    DIMENSIONS,
    FACT,
    derive_mart,
    join_star,
)
from tremorlake.models.presentation import store_marts
from tremorlake.models.staging import stage_all
from tremorlake.places.gazetteer import gazetteer
from tremorlake.reports import loads, networks, sketches, star
from tremorlake.sources.inputs import read_input, read_inputs
from tremorlake.sources.warehouse import Warehouse


def star_event_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to its dimensions, then write and return one denormalized row per event."""
    raw_df, mag_types_df, countries_df = read_inputs(
        spark, data_dir, "quake_raw", "magnitude_types", "countries"
    )
    warehouse = Warehouse.scratch(spark)
    describer = gazetteer(countries_df)
    staging_dfs = {**stage_all(raw_df), "magnitude_types": mag_types_df}
    # Stored dimensions have size statistics, so Spark can broadcast the small ones without shuffling the fact table.
    marts = store_marts(
        warehouse,
        {name: derive_mart(spark, name, staging_dfs, describer) for name in DIMENSIONS},
    )
    marts[FACT] = fact_seismic_event(
        staging_dfs["seismic_event"], keep=DIMENSION_ATTRIBUTES
    )
    return (
        warehouse.table("presentation", "event_wide")
        .replace(join_star(marts).select(*star.WIDE_COLUMNS))
        .rows
    )


def star_monthly_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per calendar month and magnitude band, with shares and month-over-month changes."""
    return star.aggregate_monthly_bands(
        current_events(read_input(spark, data_dir, "quake_raw"))
    )


def star_country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by seismic activity and summarize the reported impact in each."""
    raw_df, countries_df = read_inputs(spark, data_dir, "quake_raw", "countries")
    return star.rank_countries(current_events(raw_df), countries_df)


def star_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shaking, felt reports and significance across alert severities and magnitude bands."""
    return star.summarize_alert_impact(
        current_events(read_input(spark, data_dir, "quake_raw"))
    )


def star_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series of events, with weekly and year-to-date totals."""
    return star.build_daily_series(
        current_events(read_input(spark, data_dir, "quake_raw"))
    )


def star_hemisphere_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by hemispheres and magnitude band, with all subtotals and the grand total."""
    raw_df = read_input(spark, data_dir, "quake_raw")
    return star.build_hemisphere_cube(current_events(raw_df), current_places(raw_df))


def star_top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three strongest events per country and year."""
    raw_df, countries_df = read_inputs(spark, data_dir, "quake_raw", "countries")
    return star.get_strongest_events(current_events_with_id(raw_df), countries_df)


def network_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review rate and location quality for each reporting network."""
    return networks.build_network_scorecard(
        current_events_with_id(read_input(spark, data_dir, "quake_raw"))
    )


def product_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the product types available for events in each magnitude band."""
    return networks.summarize_product_usage(
        current_events_with_id(read_input(spark, data_dir, "quake_raw"))
    )


def audit_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, failure streaks and watermark regressions for each load job."""
    return loads.summarize_job_health(read_input(spark, data_dir, "ingest_audit"))


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts between the audit log and the main table."""
    return loads.reconcile_row_counts(
        *read_inputs(spark, data_dir, "ingest_audit", "quake_raw")
    )


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from event time to ingestion into the main table, per load date."""
    return loads.compute_load_latency(read_input(spark, data_dir, "quake_raw"))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events and places per month, for sizing the marts and place extraction."""
    return sketches.estimate_distinct_counts(read_input(spark, data_dir, "quake_raw"))


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate depth percentiles for each magnitude band."""
    return sketches.estimate_depth_quantiles(
        current_events_with_id(read_input(spark, data_dir, "quake_raw"))
    )


def approx_frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent place values (heavy hitters)."""
    return sketches.estimate_frequent_places(read_input(spark, data_dir, "quake_raw"))
