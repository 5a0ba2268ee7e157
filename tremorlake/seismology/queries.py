"""Query entry points that run the seismology analyses on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.models.events import current_events_with_id
from tremorlake.seismology import (
    activity,
    aftershocks,
    decluster,
    families,
    identity,
    zones,
)
from tremorlake.sources.inputs import read_input, read_inputs


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_events_with_id(read_input(spark, data_dir, "quake_raw"))


def grid_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, strongest event and total energy released per one-degree grid cell."""
    return activity.aggregate_grid_activity(_read_events(spark, data_dir))


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a country's event count spikes above its trailing 30-day baseline."""
    return activity.detect_activity_spikes(
        _read_events(spark, data_dir), read_input(spark, data_dir, "countries")
    )


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's magnitude-frequency curve and its slope (b-value) above each threshold."""
    return activity.compute_magnitude_frequency(
        _read_events(spark, data_dir), read_input(spark, data_dir, "countries")
    )


def previous_event_at_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event in the landing table, find the latest stored event at the same place as of its time."""
    return activity.find_previous_event_at_place(
        *read_inputs(spark, data_dir, "quake_landing", "quake_raw")
    )


def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the smaller events within 50 km and 72 hours after each major event."""
    return aftershocks.count_aftershocks(_read_events(spark, data_dir))


def aftershock_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's likely trigger and the root event of its family."""
    return families.assign_families(_read_events(spark, data_dir))


def decluster_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event as a mainshock, foreshock or aftershock, as required for hazard statistics."""
    return decluster.decluster(_read_events(spark, data_dir))


def duplicate_report_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find earthquakes reported by two networks under different ids."""
    return identity.find_duplicate_reports(_read_events(spark, data_dir))


def event_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the event ids that are linked by the feed's alias lists."""
    return identity.resolve_alias_groups(read_input(spark, data_dir, "quake_raw"))


def seismic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas of above-average event density on a quarter-degree grid."""
    return zones.seismic_zones(_read_events(spark, data_dir))
