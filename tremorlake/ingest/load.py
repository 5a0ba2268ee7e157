"""Incremental load from the feed through the landing table to the main table, followed by an audit row.

The watermark advances only with the final write, and only new ids are inserted into the main table.
A load that is interrupted at any point is therefore safe to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.attributes import MIN_MAGNITUDE
from tremorlake.functions.times import SECOND_MS, from_epoch_ms
from tremorlake.ingest.audit import INITIAL_WATERMARK_MS, LoadRun, next_watermark
from tremorlake.ingest.widths import (
    OverflowPolicy,
    WidthCheckResult,
    enforce_column_widths,
)
from tremorlake.operators.joins import filter_new_rows
from tremorlake.sources.feed import split_feed
from tremorlake.sources.schemas import LOAD_TIME_COLUMN
from tremorlake.sources.service import EventService
from tremorlake.sources.tables import Table, WriteResult
from tremorlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Either prefetched responses or the service to fetch them from.
Feed = DataFrame | EventService


class FetchError(RuntimeError):
    """Raised when the service returns no usable response for part of the requested period."""


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load: main table inserts, stored audit row, status message and optional width check."""

    added: WriteResult
    entry: DataFrame
    message: str
    widths: WidthCheckResult | None = None


def in_scope(
    start_ms: Column | int = INITIAL_WATERMARK_MS, min_magnitude: float = MIN_MAGNITUDE
) -> Column:
    """Return a predicate for events at or after `start_ms` that meet the minimum magnitude."""
    return (F.col("mag") >= min_magnitude) & (F.col("time") >= start_ms)


def insert_new(
    main_table: Table, batch_df: DataFrame, *, strict: bool = False
) -> WriteResult:
    """Append the rows of `batch_df` whose id is not in the table. Existing events are never updated."""
    insert_result = main_table.append(
        filter_new_rows(batch_df, main_table.read(), "id", strict=strict)
    )
    logger.info("Added %d rows to %s", insert_result.count, main_table.folder.path)
    return insert_result


def set_aside(warehouse: Warehouse, unusable_df: DataFrame) -> WriteResult:
    """Quarantine responses that can't be loaded, skipping those already quarantined."""
    table = warehouse.rejected_responses
    return table.append(
        unusable_df.join(table.read().select("response_id"), "response_id", "left_anti")
    )


def ingest(
    warehouse: Warehouse,
    feed: Feed,
    *,
    min_magnitude: float = MIN_MAGNITUDE,
    step_ms: int = SECOND_MS,
    long_texts: OverflowPolicy = "keep",
) -> LoadResult:
    """Load the feed's events from the current watermark. Failures are written to the audit log and re-raised.

    Unusable responses are quarantined. With a live service they also fail the load, so that the next one
    retries the same period. `long_texts` sets the policy for rows that exceed the declared column widths.
    """
    width_check = None

    def fetch_batch(start_ms: int) -> DataFrame:
        nonlocal width_check
        is_live = isinstance(feed, EventService)
        responses_df = (
            feed.fetch(warehouse.spark, start_ms, min_magnitude) if is_live else feed
        )
        feed_split = split_feed(responses_df, in_scope(start_ms, min_magnitude))
        quarantined = set_aside(warehouse, feed_split.unusable)
        if is_live and quarantined.count:
            raise FetchError(
                f"Unusable responses: {quarantined.count}. They are in the table rejected_responses."
            )
        batch_df, width_check = enforce_column_widths(
            warehouse,
            feed_split.events.withColumn(LOAD_TIME_COLUMN, F.current_timestamp()),
            long_texts,
        )
        return batch_df

    result = _load(warehouse, fetch_batch, step_ms, None)
    return replace(result, widths=width_check)


def load_batch(
    warehouse: Warehouse,
    batch_df: DataFrame,
    *,
    after_write: Callable[[str], None] | None = None,
) -> LoadResult:
    """Load prefetched raw rows. The `after_write` callback is called with 'landing', then with 'main'."""
    return _load(warehouse, lambda start_ms: batch_df, SECOND_MS, after_write)


def _load(
    warehouse: Warehouse,
    fetch_batch: Callable[[int], DataFrame],
    step_ms: int,
    after_write: Callable[[str], None] | None,
) -> LoadResult:
    notify_write = after_write or (lambda table_name: None)
    landing_table = warehouse.landing
    main_table = warehouse.main
    audit_table = warehouse.audit
    for table in (landing_table, main_table, audit_table):
        table.create_if_absent()
    run = LoadRun.begin(audit_table)
    try:
        landing_result = landing_table.replace(
            fetch_batch(run.start_ms),
            observe=[next_watermark(F.max("time"), step_ms)],
            unless_empty=True,
        )
        notify_write("landing")
        insert_result = (
            insert_new(main_table, landing_result.rows)
            if landing_result.count
            else landing_result
        )
        notify_write("main")
    except Exception as error:
        run.fail(error)
        raise
    if landing_result.count == 0:
        return LoadResult(
            insert_result,
            run.succeed(0, run.resume_point),
            "SUCCESS: No new records to ingest.",
        )
    (watermark_ms,) = landing_result.observed
    entry_df = run.succeed(
        insert_result.count,
        None if watermark_ms is None else from_epoch_ms(watermark_ms),
    )
    return LoadResult(
        insert_result, entry_df, f"SUCCESS: {insert_result.count} rows ingested."
    )
