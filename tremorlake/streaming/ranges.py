"""Split micro-batches into bounded ranges for jobs that need an ordering or grouping their input files lack."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.scratch import materialize_partitions
from tremorlake.session import create_small_df
from tremorlake.sources.tables import Table, get_batch_bytes
from tremorlake.streaming.jobs import Batch, ChangelogTable

logger = logging.getLogger(__name__)

# `reached` is the last range key written for a batch; `furthest` is the high-water mark across all batches.
_PROGRESS_SCHEMA = "batch bigint, name string, reached bigint, furthest bigint"


def make_range_writer(
    write_batch: Callable[[Batch], object],
    range_key: Column,
    row_bytes: Column,
    folder: str,
) -> Callable[[Batch], None]:
    """Return a writer that passes each batch to `write_batch` in ascending ranges of the integer `range_key`.

    Each range is roughly `get_batch_bytes` in size, based on `row_bytes`. Progress is checkpointed in `folder`,
    so a restart reprocesses one range rather than the whole backlog.
    Late rows that fall behind an already written range are still passed on, with a warning.
    """
    range_key = F.coalesce(range_key, F.lit(0))

    def write_ranges(batch: Batch) -> None:
        spark = batch.rows.sparkSession
        progress = ChangelogTable(
            Table(spark, f"{folder}/progress", _PROGRESS_SCHEMA), _get_latest_progress
        )
        checkpoint = _get_latest_progress(progress.table.read()).first()
        pending_df = (
            batch.rows.where(range_key > checkpoint.reached)
            if checkpoint and checkpoint.name == batch.name
            else batch.rows
        )
        total_bytes, min_key, max_key = pending_df.agg(
            F.zeroifnull(F.sum(row_bytes)), F.min(range_key), F.max(range_key)
        ).first()
        if min_key is None:
            return
        if checkpoint and min_key < checkpoint.furthest:
            logger.warning(
                "Batch %d holds rows that should have come before some of an earlier one.",
                batch.number,
            )
        for upper_bound, range_df in _split_into_ranges(
            pending_df,
            range_key,
            math.ceil(total_bytes / get_batch_bytes(spark)),
            max_key,
        ).items():
            sub_batch = replace(
                batch, rows=range_df, name=f"{batch.name}-to-{upper_bound}"
            )
            write_batch(sub_batch)
            progress_row = (
                batch.number,
                batch.name,
                upper_bound,
                max(upper_bound, checkpoint.furthest if checkpoint else upper_bound),
            )
            progress.add(
                create_small_df(spark, [progress_row], _PROGRESS_SCHEMA), sub_batch
            )

    return write_ranges


def _get_latest_progress(progress: DataFrame) -> DataFrame:
    return progress.orderBy(F.desc("batch"), F.desc("reached")).limit(1)


def _split_into_ranges(
    df: DataFrame, range_key: Column, num_ranges: int, max_key: int
) -> dict[int, DataFrame]:
    """Split `df` into at most `num_ranges` ranges with similar row counts, keyed by inclusive upper bound."""
    if num_ranges <= 1:
        return {max_key: df}
    percentiles = F.expr(
        f"array({', '.join(f'{i / num_ranges}D' for i in range(1, num_ranges))})"
    )
    upper_bounds = sorted(
        {*df.agg(F.percentile_approx(range_key, percentiles)).first()[0], max_key}
    )
    return materialize_partitions(
        df, F.array_min(F.filter(F.lit(upper_bounds), lambda bound: bound >= range_key))
    )
