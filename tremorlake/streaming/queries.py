"""Query entry points for the streaming jobs: each processes the files in a data directory and returns its result.

A job stores its checkpoint and tables in `folder`, which defaults to a new scratch directory. When rerun with
the same folder, it resumes from the checkpoint and reads only new files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.times import utc_date
from tremorlake.ingest.load import insert_new
from tremorlake.models.marts import derive_marts
from tremorlake.models.presentation import store_marts
from tremorlake.models.staging import stage_all
from tremorlake.places.gazetteer import gazetteer
from tremorlake.scratch import new_scratch_path
from tremorlake.sources.feed import read_feed_table
from tremorlake.sources.inputs import read_inputs, stream_input
from tremorlake.sources.schemas import COORDINATES, LOAD_TIME_COLUMN
from tremorlake.sources.warehouse import Warehouse
from tremorlake.streaming import events, feed, marts, neighbours
from tremorlake.streaming.jobs import StreamJob

logger = logging.getLogger(__name__)


def _run_on_raw_stream(
    build_job: Callable[[DataFrame, str], StreamJob],
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
) -> DataFrame:
    return build_job(
        stream_input(spark, data_dir, "quake_raw"),
        folder or new_scratch_path(spark, "stream"),
    ).run()


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flatten incoming feed responses, insert them deduplicated by event id, and return the main table."""
    responses_df = read_feed_table(
        spark, f"{data_dir}/feed_responses.parquet", streaming=True
    )
    main_df = feed.ingest_feed(
        Warehouse(spark, folder or new_scratch_path(spark, "stream")), responses_df
    ).run()
    return main_df.select(
        "response_id",
        "feature_index",
        "id",
        "time",
        "updated",
        "mag",
        "place",
        "alert",
        *COORDINATES,
    )


def stream_replay_dedup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate replayed rows in the raw stream, keeping every distinct revision."""
    return _run_on_raw_stream(events.drop_replays, spark, data_dir, folder)


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the raw stream into the event fact table."""
    key_cols = ("event_id", "event_key", "date_key", "location_key")
    return _run_on_raw_stream(events.upsert_fact, spark, data_dir, folder).select(
        *key_cols,
        "event_timestamp",
        "magnitude",
        "depth_in_km",
        "felt_count",
        "latitude",
        "longitude",
    )


def stream_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, load the landing batch, incrementally refresh all marts from it, and return their sizes."""
    raw_df, landing_df = read_inputs(spark, data_dir, "quake_raw", "quake_landing")
    magnitude_types_df, countries_df = read_inputs(
        spark, data_dir, "magnitude_types", "countries"
    )
    warehouse = Warehouse.scratch(spark, main=raw_df)
    describe_places = gazetteer(countries_df)
    store_marts(
        warehouse,
        derive_marts(
            spark,
            {**stage_all(raw_df), "magnitude_types": magnitude_types_df},
            describe_places,
        ),
    )
    insert_new(warehouse.main, landing_df)
    return marts.build_marts_refresh_job(
        warehouse, magnitude_types_df, describe_places
    ).run()


def stream_band_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return rolling 24-hour event counts per magnitude band."""
    return _run_on_raw_stream(events.band_windows, spark, data_dir, folder)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return running counts of rows that fail data quality checks, per load date."""
    return _run_on_raw_stream(events.quality_monitor, spark, data_dir, folder)


def main_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the main table and load the landing batch between quality monitor runs, then reconcile daily counts."""
    raw_df, landing_df = read_inputs(spark, data_dir, "quake_raw", "quake_landing")
    warehouse = Warehouse.scratch(spark)
    load_date = utc_date(LOAD_TIME_COLUMN)
    main_table = warehouse.main

    def run_quality_monitor() -> DataFrame:
        return events.quality_monitor(
            *main_table.follow(warehouse.folder("marts", "live_quality"))
        ).run()

    main_table.replace_in_parts(raw_df, F.concat(F.lit("load-"), load_date))
    run_quality_monitor()
    compaction_stats = main_table.compact()
    logger.info(
        "Compacted %d files into %d.",
        compaction_stats.files_before,
        compaction_stats.files_after,
    )
    insert_new(main_table, landing_df)
    count_exprs = [
        F.count("*").alias("stored_rows"),
        F.count_distinct("id").alias("distinct_ids"),
    ]
    monitored_df = run_quality_monitor().selectExpr(
        "load_date", "row_count AS monitored_rows", "failing_rows"
    )
    return (
        main_table.read()
        .groupBy(load_date.alias("load_date"))
        .agg(*count_exprs)
        .join(monitored_df, "load_date", "left")
    )


def stream_swarm_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize the stream into swarms: bursts of events in one grid cell without a long gap."""
    return _run_on_raw_stream(neighbours.swarms, spark, data_dir, folder)


def stream_aftershock_pairs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Pair each major event in the stream with nearby events in the following hour."""
    return _run_on_raw_stream(neighbours.aftershock_pairs, spark, data_dir, folder)


def stream_alert_escalations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the raw or landing revisions that raise an event's alert above all its previous levels."""
    stream_df = stream_input(spark, data_dir, "quake_raw").unionByName(
        stream_input(spark, data_dir, "quake_landing")
    )
    return events.alert_escalations(
        stream_df, folder or new_scratch_path(spark, "stream")
    ).run()


def stream_enriched_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the serious events in the stream, enriched with country and magnitude method for notifications."""
    lookup_dfs = read_inputs(spark, data_dir, "magnitude_types", "countries")
    stream_df = stream_input(spark, data_dir, "quake_raw")
    return events.build_serious_alerts_job(
        stream_df, *lookup_dfs, folder or new_scratch_path(spark, "stream")
    ).run()
