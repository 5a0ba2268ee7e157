"""Staging models: unfiltered projections of the main table with the columns each mart needs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tremorlake.session import run_concurrently
from tremorlake.sources.tables import WriteResult
from tremorlake.sources.warehouse import Warehouse

# `updated` and `id` are tie-breakers for choosing the current row among rows with the same time.
STAGING_MODELS = {
    "event_classification": ("type", "magtype", "mag", "time"),
    "location": ("place", "latitude", "longitude", "time", "updated", "id"),
    "alert_status": ("alert", "status", "tsunami", "felt", "time", "updated", "id"),
    "seismic_event": (
        "id AS event_id",
        "time AS unix_timestamp",
        "url AS event_url",
        "detail AS detail_url",
        "latitude",
        "longitude",
        "depth AS depth_in_km",
        "mag AS magnitude",
        "place AS location",
        "felt",
        "cdi",
        "mmi",
        "sig AS significance",
        "nst AS num_stations",
        "dmin AS dmin_deg",
        "rms AS rms_sec",
        "gap AS azimuthal_gap_deg",
        "type",
        "magtype",
        "alert",
        "tsunami",
        "updated",
    ),
}


def stage(raw_df: DataFrame, model: str) -> DataFrame:
    return raw_df.selectExpr(*STAGING_MODELS[model])


def stage_all(raw_df: DataFrame) -> dict[str, DataFrame]:
    return {model: stage(raw_df, model) for model in STAGING_MODELS}


def store_staging(
    warehouse: Warehouse, models: dict[str, DataFrame]
) -> dict[str, WriteResult]:
    """Overwrite the given staging tables concurrently."""
    write_tasks = {
        name: partial(warehouse.table("staging", name).replace, df)
        for name, df in models.items()
    }
    return run_concurrently(warehouse.spark, write_tasks)
