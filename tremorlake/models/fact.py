"""The seismic event fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import attributes
from tremorlake.functions.keys import named_surrogate_key
from tremorlake.functions.times import epoch_ms_to_date, epoch_ms_to_timestamp
from tremorlake.models.dimensions import build_time
from tremorlake.operators.latest import latest_rows_mostly_unique, latest_rows
from tremorlake.operators.validity import validity_columns
from tremorlake.places import parsing


def fact_rows(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one fact row per staged row. `keep` lists additional key attributes to include in the output."""
    enriched = staged.withColumns(
        {
            **attributes.classification_attributes("magnitude"),
            **attributes.alert_status_attributes(),
        }
    )
    return enriched.select(
        named_surrogate_key("event_key"),
        "event_id",
        epoch_ms_to_date("unix_timestamp").alias("date_key"),
        named_surrogate_key("location_key"),
        named_surrogate_key("event_class_key"),
        named_surrogate_key("alert_status_key"),
        epoch_ms_to_timestamp("unix_timestamp").alias("event_timestamp"),
        "event_url",
        "detail_url",
        "latitude",
        "longitude",
        "depth_in_km",
        "magnitude",
        parsing.direction("location").alias("direction_from_place"),
        parsing.distance_text("location").alias("distance_from_place_km"),
        F.col("felt").alias("felt_count"),
        F.col("cdi").alias("cdi_max"),
        F.col("mmi").alias("mmi_max"),
        "significance",
        "num_stations",
        "dmin_deg",
        "rms_sec",
        "azimuthal_gap_deg",
        *validity_columns("unix_timestamp"),
        build_time(),
        *keep,
    )


def fact_seismic_event(
    staged: DataFrame, keep: Sequence[str] = (), *, read_once: bool = False
) -> DataFrame:
    """Build one fact row per event id from its latest record. All events are included, regardless of magnitude.

    Set `read_once` when the input is expensive to rescan. This shuffles all rows, not just those with duplicate ids.
    """
    key = "event_id"
    order_by = ["unix_timestamp", "updated"]
    latest = (
        latest_rows(staged, [key], order_by)
        if read_once
        else latest_rows_mostly_unique(staged, key, order_by)
    )
    return fact_rows(latest, keep)
