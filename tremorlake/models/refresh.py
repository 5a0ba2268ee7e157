"""Incrementally refresh stored marts from a batch, with the same result as a full rebuild.

Refresh cost scales with batch size. Dimensions track the source row of each record, so the main table
is not read. The fact table is read only for the batch's dates, and only changed rows are written.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.keys import KEY_ATTRIBUTES
from tremorlake.models.dimensions import SOURCE_ROW_COLUMNS, build_location_rows
from tremorlake.models.events import current_places
from tremorlake.models.fact import fact_seismic_event
from tremorlake.models.marts import FACT, MARTS, derive_mart
from tremorlake.models.presentation import extend_mart, store_mart
from tremorlake.models.staging import stage, stage_all
from tremorlake.operators.joins import (
    lookup_join,
    flag_existing_keys,
    filter_to_batch_keys,
    filter_new_rows,
    push_down_batch_keys,
)
from tremorlake.operators.latest import latest_rows
from tremorlake.places.gazetteer import PlaceDescriber
from tremorlake.scratch import materialize
from tremorlake.session import run_concurrently
from tremorlake.sources.upserts import IS_UPDATE_COLUMN
from tremorlake.sources.warehouse import Warehouse


def refresh_marts(
    warehouse: Warehouse,
    added: DataFrame,
    magnitude_types: DataFrame,
    describe: PlaceDescriber,
    *,
    whole_events: bool = True,
) -> None:
    """Idempotently refresh the marts with the rows `added` to the main table by complete loads.

    Dimensions are written first so readers never see orphaned fact rows. A load contains all rows of
    an event, so an existing fact row for that event must have the same date. If `added` may contain only
    some of an event's rows, pass `whole_events=False` to look it up across all dates.
    """
    spark = warehouse.spark
    staged_dfs = {**stage_all(added), "magnitude_types": magnitude_types}

    def refresh_dimension(name: str) -> None:
        combined_df = (
            warehouse.table("marts", name)
            .read()
            .unionByName(derive_mart(spark, name, staged_dfs, describe))
        )
        recency_columns = [
            column for column in SOURCE_ROW_COLUMNS if column in combined_df.columns
        ]
        store_mart(
            warehouse,
            name,
            latest_rows(combined_df, KEY_ATTRIBUTES[MARTS[name].key], recency_columns),
        )

    def get_new_facts() -> DataFrame:
        facts_df = materialize(derive_mart(spark, FACT, staged_dfs, describe))
        stored_df = push_down_batch_keys(
            warehouse.table("marts", FACT).read(),
            facts_df,
            "date_key" if whole_events else "event_id",
        )
        return filter_new_rows(facts_df, stored_df, "event_id")

    tasks = {
        name: partial(refresh_dimension, name)
        for name in ("dim_event_classification", "dim_alert_status")
    }
    tasks |= {
        "dim_location": partial(_upsert_places, warehouse, added, describe),
        FACT: get_new_facts,
    }
    extend_mart(warehouse, FACT, run_concurrently(spark, tasks)[FACT])


def refresh_fact(
    warehouse: Warehouse, batch_df: DataFrame, main_df: DataFrame
) -> DataFrame:
    """Append the batch's events that are not yet in the fact table, and return the inserted rows.

    `new_location` is true if the event's place is absent from `main_df`, the main table before the batch.
    """
    new_events_df = filter_new_rows(
        stage(batch_df, "seismic_event"),
        warehouse.table("marts", FACT).read(),
        "event_id",
    )
    new_facts_df = materialize(
        fact_seismic_event(new_events_df, keep=["location"], read_once=True)
    )
    extend_mart(warehouse, FACT, new_facts_df.drop("location"))
    flagged_df = flag_existing_keys(
        new_facts_df, main_df.selectExpr("place AS location"), ["location"], "known"
    )
    return flagged_df.withColumn("new_location", ~F.col("known")).drop(
        "location", "known"
    )


def refresh_locations(
    warehouse: Warehouse,
    batch_df: DataFrame,
    main_df: DataFrame,
    describe: PlaceDescriber,
) -> DataFrame:
    """Upsert the locations of the batch's new events (those whose id is not in `main_df`).

    Only new locations are passed to `describe`. Returns the dimension row for each incoming
    location, with the `action` taken: 'inserted', 'updated' or 'unchanged'.
    """
    return _upsert_places(warehouse, filter_new_rows(batch_df, main_df, "id"), describe)


def _upsert_places(
    warehouse: Warehouse, added: DataFrame, describe: PlaceDescriber
) -> DataFrame:
    upsert_spec = MARTS["dim_location"].upserts
    null_columns = dict.fromkeys(("region", "country"), F.lit(None).cast("string"))
    incoming_df = materialize(
        build_location_rows(
            current_places(stage(added, "location")).withColumns(null_columns)
        )
    )
    stored_df = push_down_batch_keys(
        warehouse.table("marts", "dim_location").read(), incoming_df, "location"
    )
    current_df = latest_rows(
        filter_to_batch_keys(stored_df, incoming_df, ["location"]),
        ["location"],
        upsert_spec.recency,
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(
            F.expr(f"{upsert_spec.version()} > {upsert_spec.version('stored.')}"),
            "updated",
        )
        .otherwise("unchanged")
    )
    joined_df = lookup_join(
        incoming_df,
        current_df.select("location", F.struct("*").alias("stored")),
        ["location"],
    )
    joined_df = materialize(joined_df.withColumn("action", action))
    inserts_df = (
        joined_df.where("action = 'inserted'")
        .drop("stored", *null_columns)
        .withColumn("place", F.col("location"))
    )
    update_overrides = {
        "region": F.col("stored.region"),
        "country": F.col("stored.country"),
        IS_UPDATE_COLUMN: F.lit(True),
    }
    changes_df = (
        describe(inserts_df)
        .select(incoming_df.columns)
        .unionByName(
            joined_df.where("action = 'updated'")
            .withColumns(update_overrides)
            .select(incoming_df.columns)
        )
    )
    return (
        extend_mart(warehouse, "dim_location", changes_df)
        .withColumn(
            "action", F.when(F.col(IS_UPDATE_COLUMN), "updated").otherwise("inserted")
        )
        .unionByName(
            joined_df.where("action = 'unchanged'").select("stored.*", "action")
        )
    )
