"""Select events that have a timestamp and valid coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tremorlake.functions.attributes import MAGNITUDE_BANDS
from tremorlake.functions.geo import AXES, has_valid_coordinates, unit_vector

MAJOR_MAGNITUDE = MAGNITUDE_BANDS["Major"]
# An event's origin time and position.
ORIGIN_COLUMNS = ("time", *AXES)


def select_located_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return id, time, x, y, z and `extra_columns` for events with a timestamp and valid coordinates."""
    located_events = events.where("time IS NOT NULL").where(has_valid_coordinates())
    return located_events.withColumns(unit_vector()).select(
        "id", *ORIGIN_COLUMNS, *extra_columns
    )


def select_events_with_magnitude(events: DataFrame) -> DataFrame:
    """Return the located events that have a non-null magnitude."""
    return select_located_events(events.where("mag IS NOT NULL"), "mag")
