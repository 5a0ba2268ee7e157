"""Detect and upsert the revisions of existing events that the insert-only load ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.joins import (
    lookup_join,
    filter_to_batch_keys,
    push_down_batch_keys,
    union_all,
)
from tremorlake.operators.latest import latest_rows
from tremorlake.sources.schemas import RAW_SCHEMA
from tremorlake.sources.upserts import IS_UPDATE_COLUMN, UpsertSpec
from tremorlake.sources.warehouse import Warehouse

COMPARED_COLUMNS = (
    "alert",
    "depth",
    "felt",
    "latitude",
    "longitude",
    "mag",
    "magtype",
    "mmi",
    "place",
    "status",
    "time",
    "tsunami",
)

_REVISION_UPSERTS = UpsertSpec("id", ("updated", "time"))


def latest_revisions(raw_df: DataFrame, batch_df: DataFrame | None = None) -> DataFrame:
    """Return the latest revision per non-null id. A row from `batch_df` is used only if it is strictly newer."""
    if batch_df is None:
        return latest_rows(
            raw_df.where("id IS NOT NULL"), ["id"], _REVISION_UPSERTS.recency
        )
    combined_df = union_all([raw_df.withColumn("stored", F.lit(True)), batch_df]).where(
        "id IS NOT NULL"
    )
    return latest_rows(
        combined_df, ["id"], [*_REVISION_UPSERTS.recency, "stored"]
    ).drop("stored")


def newer_revisions(main_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return existing events that have a newer revision in `batch_df`, with the columns that would change."""
    incoming_df = latest_revisions(batch_df).alias("landed")
    stored_df = latest_revisions(filter_to_batch_keys(main_df, batch_df, ["id"])).alias(
        "stored"
    )
    changed_cols_sql = ", ".join(
        f"if(landed.{name} <=> stored.{name}, NULL, '{name}')"
        for name in COMPARED_COLUMNS
    )
    output_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in ("updated", "mag", "alert")
        for side in ("stored", "landed")
    ]
    return (
        incoming_df.join(stored_df, F.expr("landed.id = stored.id"))
        .where(
            "landed.updated > stored.updated OR (landed.updated IS NOT NULL AND stored.updated IS NULL)"
        )
        .selectExpr(
            "landed.id",
            *output_exprs,
            f"concat_ws(',', {changed_cols_sql}) AS changed_columns",
        )
    )


def merge_revisions(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Upsert `batch_df` into the merged main table, keeping the latest revision per id. Ties keep the stored row.

    The first merge initializes that table from the main table. Later merges read three columns for the batch's
    ids and append the new and updated rows atomically, so an interruption loses no data. Returns the table's rows
    with the `action` taken: 'inserted', 'updated' or 'kept'.
    """
    table = warehouse.merged_main
    if not table.exists():
        table.replace(
            latest_revisions(warehouse.main.read()).withColumn(
                IS_UPDATE_COLUMN, F.lit(False)
            )
        )
    matched_df = filter_to_batch_keys(
        push_down_batch_keys(table.read(), batch_df, "id"), batch_df, ["id"]
    )
    stored_versions_df = matched_df.groupBy("id").agg(
        F.expr(f"max({_REVISION_UPSERTS.version()}) AS stored")
    )
    upsert_condition = f"stored IS NULL OR {_REVISION_UPSERTS.version()} > stored"
    upserts_df = lookup_join(
        latest_revisions(batch_df), stored_versions_df, ["id"]
    ).where(upsert_condition)
    changes_df = _REVISION_UPSERTS.append(
        table,
        upserts_df.select(*RAW_SCHEMA, F.isnotnull("stored").alias(IS_UPDATE_COLUMN)),
    ).rows
    actions_df = changes_df.select(
        "id",
        F.when(F.col(IS_UPDATE_COLUMN), "updated")
        .otherwise("inserted")
        .alias("action"),
    )
    return (
        read_merged_events(warehouse)
        .join(actions_df, "id", "left")
        .fillna({"action": "kept"})
    )


def read_merged_events(warehouse: Warehouse) -> DataFrame:
    """Return the latest revision of every event in the merged table, with all raw columns."""
    return _REVISION_UPSERTS.current(warehouse.merged_main.read()).drop(
        IS_UPDATE_COLUMN
    )
