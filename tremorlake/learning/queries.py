"""Queries that fit each model on a data directory and apply it to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.learning import (
    alert_level,
    epicentres,
    forecast,
    intensity,
    place_country,
)
from tremorlake.models.events import current_events_with_id
from tremorlake.sources.inputs import read_input, read_inputs


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_events_with_id(read_input(spark, data_dir, "quake_raw"))


def learn_place_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country of every place string from the extraction service's past replies."""
    replies, raw_events = read_inputs(spark, data_dir, "place_replies", "quake_raw")
    model = place_country.fit(
        place_country.build_labelled_examples(replies.where(~place_country.held_out()))
    )
    return place_country.predict(
        model, replies.select("place").unionByName(raw_events.select("place"))
    )


def learn_alert_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an alert level for every event, including unlabelled ones."""
    return alert_level.predict_alerts(_read_events(spark, data_dir))


def learn_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing shaking intensities from magnitude and depth."""
    return intensity.impute_intensity(_read_events(spark, data_dir))


def learn_epicentre_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster epicentres into 20 compact regions without relying on place strings."""
    return epicentres.cluster_epicentres(_read_events(spark, data_dir))


def aftershock_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's event count for each active region with a fitted triggering model."""
    return forecast.forecast_next_week(_read_events(spark, data_dir))


def aftershock_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last week of data, returning expected and observed counts."""
    return forecast.backtest(_read_events(spark, data_dir))
