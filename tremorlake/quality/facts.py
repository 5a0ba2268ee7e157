"""Diagnostics for rows that fail the fact table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import attributes
from tremorlake.functions.keys import KEY_ATTRIBUTES, named_surrogate_key
from tremorlake.functions.times import epoch_ms_to_timestamp
from tremorlake.models.dimensions import FIRST_DAY, LAST_DAY, date_spine
from tremorlake.models.marts import DIMENSIONS
from tremorlake.operators.joins import union_all

_FOREIGN_KEYS = [dimension.key for dimension in DIMENSIONS.values()]


def find_events_below_min_magnitude(raw_df: DataFrame) -> DataFrame:
    """Return fact events below the minimum magnitude. `ever_qualified` is true if any revision met the minimum."""
    return (
        raw_df.groupBy("id")
        .agg(
            F.max(F.struct("time", "updated", "mag", "place")).alias("current"),
            F.max("mag").alias("max_mag"),
        )
        .where(F.col("current.mag") < attributes.MIN_MAGNITUDE)
        .select(
            F.col("id").alias("event_id"),
            F.col("current.mag").alias("magnitude"),
            F.col("current.place").alias("location"),
            epoch_ms_to_timestamp("current.time").alias("event_timestamp"),
            (F.col("max_mag") >= attributes.MIN_MAGNITUDE).alias("ever_qualified"),
        )
    )


def dimension_keys(raw_df: DataFrame) -> DataFrame:
    """Return (key_column, key_value) for every key in the dimensions built from `raw_df`."""
    enriched_df = raw_df.withColumns(
        {
            "location": F.col("place"),
            **attributes.classification_attributes(),
            **attributes.alert_status_attributes(),
        }
    )
    key_dfs = {"date_key": date_spine(raw_df.sparkSession, FIRST_DAY, LAST_DAY)}
    for key in _FOREIGN_KEYS:
        if key in KEY_ATTRIBUTES:
            key_dfs[key] = (
                enriched_df.select(*KEY_ATTRIBUTES[key])
                .distinct()
                .select(named_surrogate_key(key))
            )
    return union_all(
        df.selectExpr(f"'{key}' AS key_column", f"CAST({key} AS string) AS key_value")
        for key, df in key_dfs.items()
    )


def find_orphan_keys(fact_df: DataFrame, dim_keys_df: DataFrame) -> DataFrame:
    """Return non-null foreign keys missing from `dim_keys_df`, with the number of fact rows referencing each."""
    pairs = ", ".join(f"'{key}', CAST({key} AS string)" for key in _FOREIGN_KEYS)
    fact_keys_df = fact_df.selectExpr(
        "event_id", f"stack({len(_FOREIGN_KEYS)}, {pairs}) AS (key_column, key_value)"
    )
    return (
        union_all(
            [
                fact_keys_df.where("key_value IS NOT NULL"),
                dim_keys_df.withColumn("held", F.lit(True)),
            ]
        )
        .groupBy("key_column", "key_value")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("event_id").alias("first_event_id"),
            F.max("held").alias("held"),
        )
        .where("held IS NULL")
        .drop("held")
    )
