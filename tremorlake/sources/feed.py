"""Read and parse event feed responses, each containing one GeoJSON FeatureCollection."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.text import parse_json_object
from tremorlake.functions.times import utc_timestamp
from tremorlake.scratch import materialize
from tremorlake.sources.schemas import (
    COORDINATES,
    EVENT_SCHEMA,
    FEED_PROPERTIES,
    RESPONSES_SCHEMA,
    to_ddl,
)
from tremorlake.sources.tables import stream_parquet

MIN_HTTP_ERROR_STATUS = 400
ACCEPTED_VERDICTS = ("ok", "empty")


def read_feed_files(
    spark: SparkSession, folder: str, *, streaming: bool = False
) -> DataFrame:
    """Read a folder of JSON files, one document per file, into the archived response schema."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(folder, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        utc_timestamp("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def read_feed_table(
    spark: SparkSession, path: str, *, streaming: bool = False
) -> DataFrame:
    """Read a Parquet table of archived responses.

    Files may not be in fetch order, so a streaming read consumes all pending files at once,
    and the job splits them into `fetched_at` ranges.
    """
    if streaming:
        return stream_parquet(spark, path, to_ddl(RESPONSES_SCHEMA), bounded=False)
    return spark.read.schema(to_ddl(RESPONSES_SCHEMA)).parquet(path)


def prune_feature_schema(columns: Collection[str]) -> str:
    """Return the feature schema as DDL, pruned to the fields needed for the given raw columns."""
    fields = {"id": "string"}
    if properties := {
        name: data_type
        for name, data_type in FEED_PROPERTIES.items()
        if name.lower() in columns
    }:
        fields["properties"] = f"struct<{to_ddl(properties)}>"
    if set(COORDINATES) & set(columns):
        fields["geometry"] = "struct<coordinates array<double>>"
    return to_ddl(fields)


def parse_responses(responses: DataFrame, feature_schema: str) -> DataFrame:
    """Add `features`, parsed with `feature_schema`, and `verdict`, the response's validation status.

    Invalid responses have null features and a verdict of 'no_response', 'http_error' or 'bad_body'.
    Valid responses have a verdict of 'empty' or 'ok'.
    """
    is_http_success = F.col("http_status") < MIN_HTTP_ERROR_STATUS
    document = F.when(
        is_http_success,
        parse_json_object("body", f"features array<struct<{feature_schema}>>"),
    )
    verdict = (
        F.when(F.col("http_status").isNull(), "no_response")
        .when(~is_http_success, "http_error")
        .when(F.col("document").isNull(), "bad_body")
        .when(F.array_size("document.features") > 0, "ok")
        .otherwise("empty")
    )
    # The generator blocks predicate pushdown, which would otherwise re-parse the body for each filter.
    return responses.select(
        "*", F.explode_outer(F.array(document)).alias("document")
    ).select(
        *responses.columns,
        F.expr(
            "if(document IS NULL, NULL, coalesce(document.features, array())) AS features"
        ),
        verdict.alias("verdict"),
    )


def accepted() -> Column:
    return F.col("verdict").isin(*ACCEPTED_VERDICTS)


def flatten_feed(
    responses: DataFrame, columns: Collection[str] = tuple(EVENT_SCHEMA)
) -> DataFrame:
    """Flatten valid responses to one typed row per feature: response_id, fetched_at, feature_index and `columns`.

    No features are filtered out, and missing fields are null.
    """
    return (
        parse_responses(responses, prune_feature_schema(columns))
        .selectExpr(
            "response_id",
            "fetched_at",
            "posexplode(features) AS (feature_index, feature)",
        )
        .selectExpr(
            "response_id",
            "fetched_at",
            "feature_index",
            *_feature_select_exprs(columns),
        )
    )


@dataclass(frozen=True)
class FeedSplit:
    """`events` holds rows as returned by `flatten_feed`. `unusable` holds unmodified invalid responses and their verdict."""

    events: DataFrame
    unusable: DataFrame


def split_feed(responses: DataFrame, event_filter: Column) -> FeedSplit:
    """Split the feed into events matching `event_filter` and invalid responses, in one materialized pass."""
    parsed_df = materialize(
        parse_responses(responses, prune_feature_schema(EVENT_SCHEMA))
        .withColumn("body", F.when(~accepted(), F.col("body")))
        .selectExpr(
            *RESPONSES_SCHEMA,
            "verdict",
            "posexplode_outer(features) AS (feature_index, feature)",
        )
        .selectExpr(
            *RESPONSES_SCHEMA,
            "verdict",
            "feature_index",
            *_feature_select_exprs(EVENT_SCHEMA),
        )
        .where((F.col("feature_index").isNotNull() & event_filter) | ~accepted())
    )
    events = parsed_df.where(accepted()).drop("http_status", "body", "verdict")
    return FeedSplit(
        events, parsed_df.where(~accepted()).select(*RESPONSES_SCHEMA, "verdict")
    )


def _feature_select_exprs(columns: Collection[str]) -> list[str]:
    field_paths = {
        "id": "feature.id",
        **{name.lower(): f"feature.properties.{name}" for name in FEED_PROPERTIES},
        **{
            name: f"get(feature.geometry.coordinates, {index})"
            for index, name in enumerate(COORDINATES)
        },
    }
    return [f"{field_paths[name]} AS {name}" for name in columns]
