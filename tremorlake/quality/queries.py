"""Data quality queries over a data directory. Queries that write tables use a scratch warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tremorlake.models.fact import fact_seismic_event
from tremorlake.models.marts import derive_marts
from tremorlake.models.staging import stage, stage_all
from tremorlake.operators.checks import run_checks
from tremorlake.places.gazetteer import gazetteer
from tremorlake.quality import facts, feed, raw, suites
from tremorlake.sources.inputs import read_input, read_inputs
from tremorlake.sources.schemas import LOAD_TIME_COLUMN
from tremorlake.sources.warehouse import Warehouse


def checks_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null, uniqueness, accepted-value and range checks on the four staging models."""
    return run_checks(
        stage_all(read_input(spark, data_dir, "quake_raw")), suites.STAGING_CHECKS
    )


def checks_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the star schema checks, including referential integrity and the two business rules."""
    raw_df, mag_types_df, countries_df = read_inputs(
        spark, data_dir, "quake_raw", "magnitude_types", "countries"
    )
    marts = derive_marts(
        spark,
        {**stage_all(raw_df), "magnitude_types": mag_types_df},
        gazetteer(countries_df),
    )
    return run_checks(marts, suites.MART_CHECKS)


def source_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = datetime(2026, 12, 20)
) -> DataFrame:
    """Check whether each raw table was loaded in the 24 hours before `checked_at`."""
    tables = {
        name: read_input(spark, data_dir, name)
        for name in ("quake_raw", "quake_landing")
    }
    return raw.freshness(tables, checked_at)


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw rows into clean and quarantined tables, and return each quarantined row's rule violations."""
    quarantined_df = raw.quarantine_rows(
        Warehouse.scratch(spark), read_input(spark, data_dir, "quake_raw")
    )
    return quarantined_df.select("id", "time", "updated", "reasons")


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids that fail the uniqueness check, distinguishing duplicates from revisions."""
    return raw.find_duplicate_ids(read_input(spark, data_dir, "quake_raw"))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that fail the accepted-value checks, with their row counts and load date ranges."""
    return raw.find_domain_violations(read_input(spark, data_dir, "quake_raw"))


def magnitude_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the magnitude codes in use with the lookup table."""
    return raw.magnitude_code_coverage(
        *read_inputs(spark, data_dir, "quake_raw", "magnitude_types")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and string length for every feed column in the main table."""
    return raw.profile_columns(
        read_input(spark, data_dir, "quake_raw").drop(LOAD_TIME_COLUMN)
    )


def check_min_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact events below magnitude 5. An empty result means the check passes."""
    return facts.find_events_below_min_magnitude(
        read_input(spark, data_dir, "quake_raw")
    )


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the landing batch's fact rows that are not yet in the dimensions."""
    batch_df, raw_df = read_inputs(spark, data_dir, "quake_landing", "quake_raw")
    return facts.find_orphan_keys(
        fact_seismic_event(stage(batch_df, "seismic_event")),
        facts.dimension_keys(raw_df),
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed and malformed feed responses, and return the validation result for every response."""
    validated_df = feed.quarantine_responses(
        Warehouse.scratch(spark), read_input(spark, data_dir, "feed_responses")
    )
    return validated_df.select(
        "response_id", "verdict", "feature_count", "unloadable_count"
    )


def feed_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that exceed the declared column widths of the raw tables."""
    return feed.find_width_violations(read_input(spark, data_dir, "feed_responses"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's properties to show which are new, missing or always null."""
    return feed.detect_schema_drift(read_input(spark, data_dir, "feed_responses"))
