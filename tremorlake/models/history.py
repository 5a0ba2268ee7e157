"""Full history models for the marts, which store only current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import attributes
from tremorlake.functions.keys import KEY_ATTRIBUTES
from tremorlake.functions.times import epoch_ms_to_timestamp
from tremorlake.models.events import RECENCY_COLUMNS
from tremorlake.operators.ordered import (
    group_sum,
    lag,
    lead,
    ordered_groups,
    row_number,
)
from tremorlake.operators.validity import (
    VALIDITY_COLUMNS,
    expiry,
    validity_columns,
    with_validity,
)


def location_history(raw_df: DataFrame) -> DataFrame:
    """Return one location version per raw row, valid until just before that location's next version."""
    locations_df = raw_df.selectExpr(
        "place AS location",
        "id AS event_id",
        "time",
        "updated",
        "latitude",
        "longitude",
    )
    versions_df = with_validity(
        locations_df, ["location"], "time", tie_break=["updated", "event_id"]
    )
    return versions_df.select(
        "location", "version_no", "event_id", "latitude", "longitude", *VALIDITY_COLUMNS
    )


def alert_status_history(raw_df: DataFrame) -> DataFrame:
    """For each alert combination, collapse consecutive rows with the same review flag into one validity period."""
    key_columns = KEY_ATTRIBUTES["alert_status_key"]
    flag_column = "reviewed_by_human_flag"
    alerts_df = (
        raw_df.where("time IS NOT NULL")
        .withColumns(
            {
                **attributes.alert_status_attributes(),
                flag_column: attributes.review_flag(),
            }
        )
        .select(*key_columns, flag_column, *RECENCY_COLUMNS)
    )
    return (
        ordered_groups(alerts_df, key_columns, RECENCY_COLUMNS)
        .scan(
            position=row_number(),
            total=group_sum(F.lit(1)),
            flag_before=lag(flag_column),
        )
        .where(f"position = 1 OR NOT {flag_column} <=> flag_before")
        .scan(
            period_no=row_number(),
            next_position=lead("position"),
            next_time=lead("time"),
        )
        .rows()
        .select(
            *key_columns,
            "period_no",
            flag_column,
            F.expr("coalesce(next_position, total + 1) - position AS row_count"),
            *validity_columns("time", "next_time"),
        )
    )


def revision_history(raw_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the deduplicated revisions from both tables, with the period in which each was current."""
    columns = ("id", "time", "updated", "mag", "alert", "status")
    revisions_df = (
        raw_df.selectExpr(*columns, "true AS loaded")
        .unionByName(batch_df.selectExpr(*columns, "false AS loaded"))
        .where("id IS NOT NULL AND updated IS NOT NULL")
    )
    version = F.struct("updated", "time")
    return (
        ordered_groups(revisions_df, ["id"], ["updated", "time", F.desc("loaded")])
        .scan(version_before=lag(version))
        .where(~version.eqNullSafe(F.col("version_before")))
        .scan(
            version_no=row_number(),
            next_updated=lead("updated"),
            previous_mag=lag("mag"),
        )
        .rows()
        .select(
            "id",
            F.col("version_no").cast("int"),
            epoch_ms_to_timestamp("updated").alias("valid_from"),
            expiry("next_updated").alias("valid_to"),
            F.col("next_updated").isNull().alias("is_current"),
            "mag",
            "previous_mag",
            "alert",
            "status",
        )
    )
