"""Seismic activity statistics by location, time and magnitude."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.attributes import (
    MIN_MAGNITUDE,
    PLAUSIBLE_MAGNITUDES,
    is_plausible_magnitude,
)
from tremorlake.functions.geo import grid_cell, has_valid_coordinates
from tremorlake.functions.text import normalize_name
from tremorlake.functions.times import epoch_ms_to_date
from tremorlake.models.events import current_events_with_id
from tremorlake.operators.joins import filter_to_batch_keys, union_all
from tremorlake.operators.ordered import previous_non_null, ordered_groups
from tremorlake.places.gazetteer import with_country
from tremorlake.scratch import materialize

DEEP_EVENT_THRESHOLD_KM = 300
SPIKE_MIN_EVENTS = 5
SPIKE_FACTOR = 2
SPIKE_BASELINE_DAYS = 30
MAX_MAGNITUDE_THRESHOLD = 9
MAGNITUDE_RESOLUTION = 0.1
B_VALUE_MIN_EVENTS = 20


def aggregate_grid_activity(events: DataFrame) -> DataFrame:
    """Return the event count, strongest event and total energy released per one-degree grid cell."""
    cell_lat, cell_lon = grid_cell(1)
    return (
        events.where(has_valid_coordinates() & is_plausible_magnitude())
        .groupBy(cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("depth") >= DEEP_EVENT_THRESHOLD_KM).alias("deep_events"),
            F.expr("sum(pow(10, 1.5 * mag + 4.8)) AS energy_joules"),
            F.max("mag").alias("max_mag"),
            F.expr("min(struct(-mag, id)).id AS strongest_id"),
        )
    )


def detect_activity_spikes(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the days on which a country's event count exceeds twice its daily mean over the previous 30 days."""
    daily_counts = (
        with_country(events.where("time IS NOT NULL"), countries)
        .where("country IS NOT NULL")
        .groupBy("country", epoch_ms_to_date("time").alias("event_date"))
        .agg(F.count("*").alias("events"), F.max("mag").alias("max_mag"))
    )
    # Window partitions stay small: each country has at most one row per calendar day.
    country_window = Window.partitionBy("country").orderBy(F.unix_date("event_date"))
    baseline_window = country_window.rangeBetween(-SPIKE_BASELINE_DAYS, -1)
    return (
        daily_counts.withColumn(
            "events_before", F.coalesce(F.sum("events").over(baseline_window), F.lit(0))
        )
        .where(
            f"events >= {SPIKE_MIN_EVENTS} AND {SPIKE_BASELINE_DAYS} * events > {SPIKE_FACTOR} * events_before"
        )
        .select("country", "event_date", "events", "events_before", "max_mag")
    )


def compute_magnitude_frequency(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Count earthquakes at or above each half-magnitude threshold per country, with Aki's b-value estimate."""
    valid_events = events.where(
        F.col("mag").between(MIN_MAGNITUDE, PLAUSIBLE_MAGNITUDES[1])
    )
    magnitude_bins = (
        with_country(
            valid_events.where(normalize_name("type") == "earthquake"), countries
        )
        .groupBy(
            "country",
            F.least(
                F.floor(2 * F.col("mag")), F.lit(2 * MAX_MAGNITUDE_THRESHOLD)
            ).alias("halves"),
        )
        .agg(F.count("*").alias("events"), F.sum("mag").alias("mag_sum"))
    )
    mean_excess = F.col("mean_mag") - F.col("min_mag") + MAGNITUDE_RESOLUTION / 2
    return (
        magnitude_bins.withColumn(
            "reached", F.expr(f"explode(sequence({2 * MIN_MAGNITUDE}, halves))")
        )
        .groupBy("country", (F.col("reached") / 2).alias("min_mag"))
        .agg(
            F.sum("events").alias("events"),
            (F.sum("mag_sum") / F.sum("events")).alias("mean_mag"),
        )
        .withColumn(
            "b_value",
            F.when(
                F.col("events") >= B_VALUE_MIN_EVENTS, math.log10(math.e) / mean_excess
            ),
        )
    )


def find_previous_event_at_place(batch: DataFrame, history: DataFrame) -> DataFrame:
    """For each batch event, find the latest stored record of another event at the same place as of its time.

    This as-of join avoids generating row pairs. Both tables are unioned and sorted per place, then two values
    are forward-filled: the previous stored record, and the latest one whose event id differs from that record's.
    """
    incoming = current_events_with_id(batch).selectExpr(
        "id", "place", "time", "true AS landed"
    )
    existing = filter_to_batch_keys(history, batch, ["place"]).where(
        "id IS NOT NULL AND place IS NOT NULL AND time IS NOT NULL"
    )
    existing = existing.selectExpr(
        "id", "place", "time", "false AS landed", "updated", "mag"
    )
    return (
        ordered_groups(
            materialize(union_all([existing, incoming])),
            ["place"],
            ["time", "landed", "updated", "id"],
        )
        .scan(last=previous_non_null(F.expr("if(landed, NULL, struct(id, mag, time))")))
        .scan(
            last_other=previous_non_null(
                F.expr("if(NOT landed AND id != last.id, last, NULL)")
            )
        )
        .rows()
        .where("landed")
        .withColumn("previous", F.expr("if(last.id = id, last_other, last)"))
        .selectExpr(
            "id",
            "place",
            "time",
            "previous.id AS previous_id",
            "previous.mag AS previous_mag",
            "time - previous.time AS quiet_ms",
        )
    )
