"""Business rules that derive descriptive attributes from measurements."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorlake.functions import ColumnOrName, as_column

# Inclusive lower bound of each band. A band ends where the next begins; the last has no upper bound.
MAGNITUDE_BANDS = {"Moderate": 5, "Strong": 6, "Major": 7, "Great": 8, "Extreme": 9}
# Alert levels in ascending order of severity.
ALERT_LEVELS = ("green", "yellow", "orange", "red")
# Maps each review status to whether the event was manually reviewed.
REVIEW_FLAGS = {"automatic": "N", "reviewed": "Y"}

MIN_MAGNITUDE = 5
PLAUSIBLE_MAGNITUDES = (-2, 10)


def bucketize(col: ColumnOrName, lower_bounds: Mapping[str, float]) -> Column:
    """Return the label with the greatest lower bound <= `col`, or null if there is none."""
    col = as_column(col)
    labels_descending = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return F.coalesce(
        *[F.when(col >= lower_bounds[label], label) for label in labels_descending]
    )


def decode(col: ColumnOrName, mapping: Mapping) -> Column:
    """Look up `col` in `mapping`, returning null for unmapped values."""
    map_col = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.try_element_at(map_col, as_column(col))


def yes_no_flag(condition: Column) -> Column:
    """Return 'Y' if the condition is true and 'N' if it is false or null."""
    return F.when(condition, "Y").otherwise("N")


def magnitude_band(mag: ColumnOrName = "mag") -> Column:
    return bucketize(mag, MAGNITUDE_BANDS)


def is_plausible_magnitude(mag: ColumnOrName = "mag") -> Column:
    return as_column(mag).between(*PLAUSIBLE_MAGNITUDES)


def magnitude_code(magtype: ColumnOrName = "magtype") -> Column:
    return F.trim(F.upper(magtype))


def alert_rank(alert: ColumnOrName = "alert") -> Column:
    """Return the alert's severity rank from 1 (green) to 4 (red), ignoring case."""
    return decode(
        F.lower(alert),
        {level: rank for rank, level in enumerate(ALERT_LEVELS, start=1)},
    )


def review_flag(status: ColumnOrName = "status") -> Column:
    return decode(F.lower(status), REVIEW_FLAGS)


def hemisphere(
    degrees: ColumnOrName, positive_label: str, negative_label: str
) -> Column:
    """Return the hemisphere label for a coordinate, or null if the coordinate is zero or null."""
    degrees = as_column(degrees)
    return F.when(degrees > 0, positive_label).when(degrees < 0, negative_label)


def hemisphere_attributes() -> dict[str, Column]:
    return {
        "lat_hemisphere": hemisphere("latitude", "N", "S"),
        "lon_hemisphere": hemisphere("longitude", "E", "W"),
    }


def classification_attributes(mag: ColumnOrName = "mag") -> dict[str, Column]:
    """Return the natural key columns of the event classification dimension."""
    return {
        "event_type": F.trim("type"),
        "magnitude_type_code": magnitude_code(),
        "magnitude_band": magnitude_band(mag),
    }


def alert_status_attributes() -> dict[str, Column]:
    """Return the natural key columns of the alert status dimension."""
    return {
        "pager_alert_level": F.col("alert"),
        "tsunami_flag": yes_no_flag(F.col("tsunami") == 1),
        "felt_by_human_flag": yes_no_flag(F.col("felt") > 0),
    }
