"""Queries that run the models on a data directory. Queries that write use a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.models import dimensions, fact, history, refresh
from tremorlake.models.marts import FACT, REFRESH_COLUMNS
from tremorlake.models.presentation import store_mart
from tremorlake.models.staging import stage, stage_all, store_staging
from tremorlake.places.extraction import Model, archive_extractor
from tremorlake.places.gazetteer import gazetteer
from tremorlake.sources.inputs import read_input, read_inputs
from tremorlake.sources.schemas import LOAD_TIME_COLUMN
from tremorlake.sources.warehouse import Warehouse


def _load_staging_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return stage(read_input(spark, data_dir, "quake_raw"), model)


def _stored(name: str, df: DataFrame) -> DataFrame:
    return store_mart(Warehouse.scratch(df.sparkSession), name, df).drop(
        LOAD_TIME_COLUMN, *REFRESH_COLUMNS
    )


def staging_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four staging tables and return the one at event grain."""
    results = store_staging(
        Warehouse.scratch(spark), stage_all(read_input(spark, data_dir, "quake_raw"))
    )
    return results["seismic_event"].rows.drop("updated")


def dim_event_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the event classification dimension: event type, magnitude method and magnitude band."""
    staged_df = _load_staging_model(spark, data_dir, "event_classification")
    magnitude_types_df = read_input(spark, data_dir, "magnitude_types")
    return _stored(
        "dim_event_classification",
        dimensions.dim_event_classification(staged_df, magnitude_types_df),
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the location dimension: place description, region, country and hemispheres."""
    describe = gazetteer(read_input(spark, data_dir, "countries"))
    return _stored(
        "dim_location",
        dimensions.dim_location(
            _load_staging_model(spark, data_dir, "location"), describe
        ),
    )


def dim_location_extracted(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write and return the location dimension, with regions and countries extracted by a language model.

    Archived responses take precedence, followed by those cached in `folder` by earlier calls. If no model
    is given, the remaining places fall back to the offline rules.
    """
    warehouse = Warehouse(spark, folder) if folder else Warehouse.scratch(spark)
    describe = archive_extractor(
        warehouse, read_input(spark, data_dir, "place_replies"), model
    )
    return _stored(
        "dim_location",
        dimensions.dim_location(
            _load_staging_model(spark, data_dir, "location"), describe
        ),
    )


def dim_alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the alert status dimension: alert level, tsunami flag and felt flag."""
    return _stored(
        "dim_alert_status",
        dimensions.dim_alert_status(
            _load_staging_model(spark, data_dir, "alert_status")
        ),
    )


def fact_seismic_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: one current row per event, with its keys and measures."""
    return _stored(
        FACT,
        fact.fact_seismic_event(_load_staging_model(spark, data_dir, "seismic_event")),
    )


def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, append the landing batch's new events, and return the inserted rows."""
    raw_df, batch_df = read_inputs(spark, data_dir, "quake_raw", "quake_landing")
    warehouse = Warehouse.scratch(spark)
    store_mart(warehouse, FACT, fact.fact_seismic_event(stage(raw_df, "seismic_event")))
    return refresh.refresh_fact(warehouse, batch_df, raw_df).select(
        "event_id",
        "event_key",
        "date_key",
        "location_key",
        "event_timestamp",
        "magnitude",
        "new_location",
    )


def dim_location_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location dimension, upsert the landing batch's locations, and return the action taken for each."""
    raw_df, batch_df, countries_df = read_inputs(
        spark, data_dir, "quake_raw", "quake_landing", "countries"
    )
    warehouse = Warehouse.scratch(spark)
    describe = gazetteer(countries_df)
    store_mart(
        warehouse,
        "dim_location",
        dimensions.dim_location(stage(raw_df, "location"), describe),
    )
    return refresh.refresh_locations(warehouse, batch_df, raw_df, describe).select(
        "location",
        "action",
        "country",
        "lat_hemisphere",
        "lon_hemisphere",
        "row_effective_date",
    )


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full version history of the location dimension."""
    return history.location_history(read_input(spark, data_dir, "quake_raw"))


def alert_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert status dimension as SCD Type 2, with a new period whenever the review flag changes."""
    return history.alert_status_history(read_input(spark, data_dir, "quake_raw"))


def event_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every known revision of each event, with the period in which it was current."""
    return history.revision_history(
        *read_inputs(spark, data_dir, "quake_raw", "quake_landing")
    )
