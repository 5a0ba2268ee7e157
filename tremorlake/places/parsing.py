"""Parse place descriptions into their components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import ColumnOrName, as_column
from tremorlake.functions.attributes import decode
from tremorlake.functions.text import (
    blank_to_null,
    regexp_extract_or_null,
    normalize_name,
)

# Prefix patterns for places described relative to a town.
DISTANCE_PATTERN = "^([0-9]+ km)"
OFFSET_PATTERN = "^([0-9]+) km ([NSEW]+) of"
# The 16 compass points, clockwise from north.
COMPASS_POINTS = (
    "N",
    "NNE",
    "NE",
    "ENE",
    "E",
    "ESE",
    "SE",
    "SSE",
    "S",
    "SSW",
    "SW",
    "WSW",
    "W",
    "WNW",
    "NW",
    "NNW",
)


def distance_text(place: ColumnOrName) -> Column:
    """Extract the leading distance, such as '12 km'."""
    return regexp_extract_or_null(place, DISTANCE_PATTERN)


def direction(place: ColumnOrName) -> Column:
    return regexp_extract_or_null(place, OFFSET_PATTERN, 2)


def ending(place: ColumnOrName) -> Column:
    """Return the normalized country candidate: the text after the last comma, or the whole string if there is none."""
    return normalize_name(F.substring_index(place, ",", -1))


def locality(place: ColumnOrName) -> Column:
    """Return the text before the last comma with any leading offset removed; empty if there is no comma."""
    before_comma = F.left(
        place, F.length(place) - F.length(F.substring_index(place, ",", -1)) - 1
    )
    return F.regexp_replace(before_comma, OFFSET_PATTERN + " ", "")


def clean_region(region: ColumnOrName, country: ColumnOrName) -> Column:
    """Strip the country name and any trailing comma from the region; null if the result is blank."""
    without_country = F.replace(as_column(region), as_column(country))
    return blank_to_null(F.trim(F.regexp_replace(without_country, r",\s*\z", "")))


def parse_offsets(raw_df: DataFrame) -> DataFrame:
    """Return each distinct place with its row count and its distance and bearing from the reference town."""
    bearings = {
        point: 360 * index / len(COMPASS_POINTS)
        for index, point in enumerate(COMPASS_POINTS)
    }
    return (
        raw_df.where("place IS NOT NULL")
        .groupBy("place")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "distance_km": regexp_extract_or_null("place", OFFSET_PATTERN).cast(
                    "double"
                ),
                "direction": direction("place"),
            }
        )
        .withColumns(
            {
                "bearing_deg": decode("direction", bearings),
                "anchor": blank_to_null(
                    F.trim(F.regexp_extract("place", OFFSET_PATTERN + "([^,]*)", 3))
                ),
            }
        )
    )
