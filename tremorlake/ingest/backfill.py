"""Backfill from the archived feed as daily loads, and detect the late events that such loads miss.

Each load's watermark depends on the previous one, but no loop over days is needed. A batch never
moves the watermark back, and an event that a load filters out could not have advanced it. The watermark
after a given day is therefore the running maximum of the per-day watermarks of the successful days.

The unpartitioned windows and the broadcasts below hold only one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tremorlake.functions.times import (
    timestamp_to_epoch_ms,
    epoch_ms_to_timestamp,
    utc_date,
)
from tremorlake.ingest.audit import (
    FAILURE,
    INITIAL_WATERMARK_MS,
    JOB_ID,
    SOURCE_NAME,
    SUCCESS,
    next_watermark,
)
from tremorlake.ingest.load import in_scope, set_aside
from tremorlake.operators.joins import lookup_join, union_all
from tremorlake.scratch import materialize
from tremorlake.session import run_concurrently
from tremorlake.sources.feed import FeedSplit, flatten_feed, split_feed
from tremorlake.sources.schemas import LOAD_TIME_COLUMN
from tremorlake.sources.warehouse import Warehouse


def _run_date_window(frame_end: int = Window.currentRow) -> WindowSpec:
    return Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, frame_end)


def _with_run_date(df: DataFrame) -> DataFrame:
    return df.withColumn("run_date", F.col("fetched_at").cast("date"))


def _daily_runs(responses_df: DataFrame, feed_split: FeedSplit) -> DataFrame:
    """Return one row per daily load, with its unusable response count and its start and end watermarks."""
    activity_dfs = [
        responses_df.select("fetched_at"),
        feed_split.unusable.selectExpr("fetched_at", "response_id AS unusable_id"),
        feed_split.events.select("fetched_at", "time"),
    ]
    daily_df = (
        _with_run_date(union_all(activity_dfs))
        .groupBy("run_date")
        .agg(
            F.max("fetched_at").alias("run_time"),
            F.count("unusable_id").alias("unusable"),
            F.min("unusable_id").alias("first_unusable"),
            F.max("time").alias("max_time"),
        )
    )
    daily_watermark = F.when(F.col("unusable") == 0, next_watermark("max_time"))
    landing_date = F.expr("if(unusable = 0 AND max_time >= start_ms, run_date, NULL)")
    return daily_df.withColumns(
        {
            "load_id": F.count("*").over(_run_date_window()),
            "start_ms": F.coalesce(
                F.max(daily_watermark).over(_run_date_window(-1)),
                F.lit(INITIAL_WATERMARK_MS),
            ),
            "resume_ms": F.when(
                F.col("unusable") == 0, F.max(daily_watermark).over(_run_date_window())
            ),
        }
    ).withColumn(
        "last_landed",
        F.max(landing_date).over(_run_date_window(Window.unboundedFollowing)),
    )


def replay_daily(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Backfill an empty warehouse as if one load had run per fetch date, and return the audit table.

    Any unusable response fails that day's entire load, just as a failed request would. The audit
    table is written last, so an interrupted backfill can be rerun.
    """
    if not warehouse.audit.read().isEmpty():
        raise ValueError(
            "A backfill starts from empty tables, but this warehouse has logged loads."
        )
    feed_split = split_feed(responses_df, in_scope())
    runs_df = materialize(_daily_runs(responses_df, feed_split))
    batches_df = (
        _with_run_date(feed_split.events)
        .join(F.broadcast(runs_df.where("unusable = 0")), "run_date")
        .where(in_scope(F.col("start_ms")))
        .withColumn(
            LOAD_TIME_COLUMN, F.timestamp_millis(timestamp_to_epoch_ms("run_time"))
        )
    )
    keyed_df = batches_df.where("id IS NOT NULL")
    first_loads_df = keyed_df.groupBy("id").agg(F.min("load_id").alias("load_id"))
    write_results = run_concurrently(
        warehouse.spark,
        {
            "main": lambda: warehouse.main.replace(
                lookup_join(keyed_df, first_loads_df, ["id", "load_id"], "left_semi")
            ),
            "landing": lambda: warehouse.landing.replace(
                batches_df.where("run_date = last_landed")
            ),
            "rejected": lambda: set_aside(warehouse, feed_split.unusable),
        },
    )
    return warehouse.audit.replace(
        _build_audit_entries(runs_df, write_results["main"].rows)
    ).rows


def _build_audit_entries(runs_df: DataFrame, main_df: DataFrame) -> DataFrame:
    insert_counts_df = main_df.groupBy(
        utc_date(LOAD_TIME_COLUMN).alias("run_date")
    ).count()
    is_failed = F.col("unusable") > 0
    error_message = F.format_string(
        "Unusable responses: %d, starting with response %d.",
        "unusable",
        "first_unusable",
    )
    return runs_df.join(insert_counts_df, "run_date", "left").select(
        "load_id",
        F.lit(JOB_ID).alias("job_id"),
        F.lit(SOURCE_NAME).alias("source_name"),
        F.col("run_time").alias("last_query_time"),
        epoch_ms_to_timestamp("resume_ms").alias("last_updated_time"),
        F.coalesce("count", F.lit(0)).alias("new_rows_ingested"),
        F.when(is_failed, FAILURE).otherwise(SUCCESS).alias("status"),
        F.when(is_failed, error_message).alias("error_message"),
    )


def find_missed_late_events(responses_df: DataFrame) -> DataFrame:
    """Return events that only appeared in the feed after the watermark had passed their event time.

    `min_lateness_ms` is the minimum lookback needed to capture the event.
    """
    events_df = materialize(
        _with_run_date(
            flatten_feed(responses_df, ("id", "mag", "time")).where(in_scope())
        )
    )
    cutoffs_df = (
        events_df.groupBy("run_date")
        .agg(F.max("time").alias("max_time"))
        .select(
            "run_date",
            F.max(next_watermark("max_time"))
            .over(_run_date_window(-1))
            .alias("cutoff"),
        )
    )
    return (
        events_df.where("id IS NOT NULL")
        .join(F.broadcast(cutoffs_df), "run_date")
        .groupBy("id")
        .agg(
            F.count("*").alias("offers"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("mag").alias("max_mag"),
            F.expr("min(coalesce(cutoff - time, 0)) AS min_lateness_ms"),
        )
        .where("min_lateness_ms > 0")
    )
