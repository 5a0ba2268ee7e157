"""Data quality check suites for each warehouse layer."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.attributes import (
    ALERT_LEVELS,
    MAGNITUDE_BANDS,
    MIN_MAGNITUDE,
    PLAUSIBLE_MAGNITUDES,
    REVIEW_FLAGS,
)
from tremorlake.functions.geo import LATITUDE_RANGE, LONGITUDE_RANGE
from tremorlake.functions.times import utc_now
from tremorlake.models.marts import AUDIT_COLUMNS, DIMENSIONS, FACT
from tremorlake.models.presentation import view_name
from tremorlake.operators.checks import (
    Check,
    accepted_range,
    accepted_values,
    not_null,
    relationship,
    run_checks,
    unique,
)
from tremorlake.operators.validity import VALIDITY_COLUMNS
from tremorlake.places.replies import COUNTRY_IN_REGION
from tremorlake.sources.schemas import (
    COORDINATES,
    LOAD_TIME_COLUMN,
    MAGNITUDE_TYPES_SCHEMA,
)
from tremorlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ACCEPTED_VALUES = {
    "alert": ALERT_LEVELS,
    "status": tuple(REVIEW_FLAGS),
    "tsunami": (0, 1),
}

_ALERT, _STATUS, _TSUNAMI = (
    accepted_values(column, values) for column, values in ACCEPTED_VALUES.items()
)
_COORDINATE_CHECKS = [
    accepted_range("latitude", *LATITUDE_RANGE),
    accepted_range("longitude", *LONGITUDE_RANGE),
]


def _primary_key_checks(column: str) -> list[Check]:
    return [*not_null(column), unique(column)]


# Row-level staging checks, expressed with the main table's column names.
RAW_RULES = {
    "null": not_null(
        "id",
        "time",
        "url",
        "detail",
        *COORDINATES,
        "mag",
        "place",
        "type",
        "magtype",
        "status",
        "tsunami",
    ),
    "value": [_ALERT, _STATUS, _TSUNAMI],
    "range": [*_COORDINATE_CHECKS, accepted_range("mag", *PLAUSIBLE_MAGNITUDES)],
}

SEED_CHECKS = {"magnitude_types": not_null(*MAGNITUDE_TYPES_SCHEMA)}

STAGING_CHECKS = {
    "event_classification": not_null("type", "magtype", "mag", "time"),
    "location": not_null("place", "latitude", "longitude", "time"),
    "alert_status": [*not_null("status", "tsunami", "time"), _ALERT, _STATUS, _TSUNAMI],
    "seismic_event": [
        *_primary_key_checks("event_id"),
        *not_null(
            "unix_timestamp",
            "event_url",
            "detail_url",
            "latitude",
            "longitude",
            "depth_in_km",
        ),
        *not_null("magnitude", "location", "type", "magtype", "tsunami"),
        _ALERT,
        _TSUNAMI,
        *_COORDINATE_CHECKS,
        accepted_range("magnitude", *PLAUSIBLE_MAGNITUDES),
    ],
}

MART_CHECKS = {
    "dim_date": [
        *_primary_key_checks("date_key"),
        *not_null(
            "day_of_month", "day_name", "day_of_week_iso", "is_weekend", "iso_week"
        ),
        *not_null(
            "month_number",
            "month_name",
            "quarter",
            "year",
            "year_month",
            LOAD_TIME_COLUMN,
        ),
    ],
    "dim_event_classification": [
        *_primary_key_checks("event_class_key"),
        *not_null("event_type", "magnitude_type_code", *AUDIT_COLUMNS),
        accepted_values("magnitude_band", MAGNITUDE_BANDS),
    ],
    "dim_location": [
        *_primary_key_checks("location_key"),
        *not_null("location", *VALIDITY_COLUMNS),
        accepted_values("lat_hemisphere", ("N", "S")),
        accepted_values("lon_hemisphere", ("E", "W")),
        Check("region", "country_not_in_region", COUNTRY_IN_REGION),
    ],
    "dim_alert_status": [
        *_primary_key_checks("alert_status_key"),
        *not_null(*AUDIT_COLUMNS),
        accepted_values("reviewed_by_human_flag", ("Y", "N")),
        accepted_values("tsunami_flag", ("Y", "N")),
        accepted_values("felt_by_human_flag", ("Y", "N")),
    ],
    FACT: [
        *_primary_key_checks("event_key"),
        *not_null("event_id", "event_timestamp", *AUDIT_COLUMNS),
        *not_null(*[dimension.key for dimension in DIMENSIONS.values()]),
        *[relationship(dimension.key, name) for name, dimension in DIMENSIONS.items()],
        Check("magnitude", "min_magnitude", f"magnitude < {MIN_MAGNITUDE}"),
    ],
}

# Each view inherits its mart's single-column checks for the columns it exposes.
VIEW_CHECKS = {
    view_name(mart): [
        check
        for check in checks
        if check.name in ("not_null", "unique", "accepted_values")
        and check.column not in AUDIT_COLUMNS
    ]
    for mart, checks in MART_CHECKS.items()
}

ALL_CHECKS = {**SEED_CHECKS, **STAGING_CHECKS, **MART_CHECKS, **VIEW_CHECKS}


def record_checks(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    suites: Mapping[str, Sequence[Check]],
) -> DataFrame:
    """Run the suites, append the results to the warehouse's `check_results` table, and log each failure.

    A view exposes all rows of its mart, so when both are checked, the view reuses the mart's results.
    """
    view_to_mart = {
        view_name(mart): mart for mart in suites if view_name(mart) in suites
    }
    results_df = run_checks(tables, suites, view_to_mart).withColumn(
        "checked_at", utc_now()
    )
    stored_df = warehouse.table("admin", "check_results").append(results_df).rows
    for row in stored_df.where(~F.col("passed")).collect():
        logger.warning(
            "%s.%s fails %s: %d",
            row.model,
            row.column_name,
            row.check_name,
            row.failures,
        )
    return stored_df
