"""Streaming ingestion of feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.times import timestamp_to_epoch_ms, epoch_ms_to_timestamp
from tremorlake.ingest.audit import LoadRun, next_watermark
from tremorlake.ingest.load import in_scope, set_aside
from tremorlake.operators.joins import (
    lookup_join,
    filter_new_rows,
    push_down_batch_keys,
)
from tremorlake.sources.feed import split_feed
from tremorlake.sources.schemas import LOAD_TIME_COLUMN, RAW_WITH_LINEAGE_SCHEMA
from tremorlake.sources.warehouse import Warehouse
from tremorlake.streaming.jobs import Batch, StreamJob
from tremorlake.streaming.ranges import make_range_writer


def ingest_feed(warehouse: Warehouse, responses_df: DataFrame) -> StreamJob:
    """Build a job that loads each event id into the main table once, from the first response containing it.

    Pending responses are processed in fetch order, one bounded range at a time. A response that arrives
    out of order is logged, and only adds ids that have not been loaded yet.
    Progress is tracked by the stream's checkpoint instead of the audit watermark, so late events are not
    lost. Each row also records its source response and feature index.
    """
    main_table = warehouse.table("raw", "main", RAW_WITH_LINEAGE_SCHEMA)

    def load_batch(batch: Batch) -> None:
        run = LoadRun.begin(warehouse.audit)
        try:
            parsed_feed = split_feed(batch.rows, in_scope())
            set_aside(warehouse, parsed_feed.unusable)
            existing_df = push_down_batch_keys(
                main_table.read(), parsed_feed.events, "id"
            )
            new_events_df = _filter_to_first_response(
                filter_new_rows(parsed_feed.events, existing_df, "id"),
                among=parsed_feed.events,
            )
            write_result = main_table.append(
                new_events_df.withColumn(LOAD_TIME_COLUMN, F.current_timestamp()),
                batch.name,
            )
            (batch_watermark,) = parsed_feed.events.agg(
                epoch_ms_to_timestamp(next_watermark(F.max("time")))
            ).first()
        except Exception as error:
            run.fail(error)
            raise
        run.succeed(
            write_result.count,
            max(filter(None, (batch_watermark, run.resume_point)), default=None),
            batch.name,
        )

    folder = warehouse.folder("admin", "feed_stream")
    write_in_fetch_order = make_range_writer(
        load_batch, timestamp_to_epoch_ms("fetched_at"), F.octet_length("body"), folder
    )
    return StreamJob(responses_df, folder, write_in_fetch_order, main_table.read)


def _filter_to_first_response(events_df: DataFrame, among: DataFrame) -> DataFrame:
    """Keep only the events from the earliest response in `among` that contains their id."""
    first_responses_df = among.groupBy("id").agg(
        F.expr("min(struct(fetched_at, response_id)).response_id AS response_id")
    )
    return lookup_join(
        events_df, first_responses_df, ["id", "response_id"], "left_semi"
    )
