"""Geospatial functions that represent positions as points on the unit sphere.

In 3D, the poles and the antimeridian need no special handling, and distance thresholds can be
checked by comparing squared chord lengths, which avoids per-pair trigonometry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
LATITUDE_RANGE = (-90, 90)
LONGITUDE_RANGE = (-180, 180)
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    return F.col("latitude").between(*LATITUDE_RANGE) & F.col("longitude").between(
        *LONGITUDE_RANGE
    )


def unit_vector() -> dict[str, Column]:
    """Convert `latitude` and `longitude` to x, y and z. Equivalent coordinates yield the same vector."""
    cos_lat = "if(abs(latitude) = 90, 0D, cos(radians(latitude)))"
    lon_radians = "radians(if(longitude = 180, -180D, longitude))"
    return {
        "x": F.expr(f"{cos_lat} * cos({lon_radians})"),
        "y": F.expr(f"{cos_lat} * sin({lon_radians})"),
        "z": F.expr("sin(radians(latitude))"),
    }


def km_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def squared_chord(prefix: str) -> Column:
    """Return the squared chord length between the row's vector and the one whose columns start with `prefix`."""
    return F.expr(
        " + ".join(
            f"({axis} - {prefix}{axis}) * ({axis} - {prefix}{axis})" for axis in AXES
        )
    )


def great_circle_km(chord_squared: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(chord_squared) / 2, F.lit(1.0)))


def grid_cell(cells_per_degree: float) -> tuple[Column, Column]:
    """Return the grid cell's row and column. The north pole is clamped to the top row; longitude 180 wraps to -180."""
    top_row = math.ceil(90 * cells_per_degree) - 1
    longitude = F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    return (
        F.least(F.floor(F.col("latitude") * cells_per_degree), F.lit(top_row)).cast(
            "int"
        ),
        F.floor(longitude * cells_per_degree).cast("int"),
    )
