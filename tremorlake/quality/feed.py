"""Checks on feed responses before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.joins import union_all
from tremorlake.scratch import materialize
from tremorlake.session import create_small_df
from tremorlake.sources.feed import (
    accepted,
    prune_feature_schema,
    flatten_feed,
    parse_responses,
)
from tremorlake.sources.schemas import FEED_PROPERTIES, RAW_WIDTHS, RESPONSES_SCHEMA
from tremorlake.sources.tables import Table
from tremorlake.sources.warehouse import Warehouse


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Return each response with its verdict, feature count, and count of features missing id, mag or time."""
    unloadable_sql = "filter(features, f -> f.id IS NULL OR f.properties.mag IS NULL OR f.properties.time IS NULL)"
    return parse_responses(
        responses_df, prune_feature_schema(("mag", "time"))
    ).selectExpr(
        *RESPONSES_SCHEMA,
        "verdict",
        "CAST(array_size(features) AS bigint) AS feature_count",
        f"CAST(array_size({unloadable_sql}) AS bigint) AS unloadable_count",
    )


def quarantine_responses(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Write accepted and quarantined responses to separate tables and return the union of both."""
    tables = {
        target: warehouse.table("raw", f"{target}_responses")
        for target in ("accepted", "quarantined")
    }
    target_col = F.when(accepted(), "accepted").otherwise("quarantined")
    return union_all(
        Table.replace_each(
            tables, validate_responses(responses_df), target_col
        ).values()
    )


def find_width_violations(responses_df: DataFrame) -> DataFrame:
    """Return one row per feature and field whose value exceeds the declared column width."""
    stack_args = ", ".join(
        f"'{name}', length({name}), {width}" for name, width in RAW_WIDTHS.items()
    )
    return (
        flatten_feed(responses_df, tuple(RAW_WIDTHS))
        .selectExpr(
            "*",
            f"stack({len(RAW_WIDTHS)}, {stack_args}) AS (column_name, value_length, max_length)",
        )
        .where("value_length > max_length")
        .select(
            "response_id",
            "feature_index",
            "column_name",
            "id",
            "value_length",
            "max_length",
        )
    )


def detect_schema_drift(responses_df: DataFrame) -> DataFrame:
    """For each expected or observed property, count the features where it is populated, null or absent."""
    features_df = parse_responses(
        responses_df, "properties map<string, string>"
    ).selectExpr("fetched_at", "explode(features.properties) AS properties")
    # posexplode_outer emits a row even for a feature with no properties, so `first_rows` sums to the feature count.
    counts_df = materialize(
        features_df.selectExpr(
            "fetched_at", "posexplode_outer(properties) AS (position, property, value)"
        )
        .groupBy("property")
        .agg(
            F.expr("count_if(coalesce(position, 0) = 0) AS first_rows"),
            F.count("value").alias("with_value"),
            F.expr("count_if(value IS NULL) AS with_null"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    feature_count = counts_df.agg(F.expr("coalesce(sum(first_rows), 0)")).scalar()
    expected_df = create_small_df(
        responses_df.sparkSession,
        [(name, True) for name in FEED_PROPERTIES],
        "property string, expected boolean",
    )
    return (
        counts_df.where("property IS NOT NULL")
        .join(expected_df, "property", "full")
        .fillna({"expected": False, "with_value": 0, "with_null": 0})
        .withColumn("absent", feature_count - F.expr("with_value + with_null"))
        .select(
            "property",
            "expected",
            "with_value",
            "with_null",
            "absent",
            "first_seen",
            "last_seen",
        )
    )
