"""The audit log: one row per load, recording the watermark that the next load starts from."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import ColumnOrName, as_column
from tremorlake.functions.times import (
    SECOND_MS,
    floor_div,
    iso_seconds,
    to_epoch_ms,
    utc_now,
)
from tremorlake.session import create_small_df
from tremorlake.sources.schemas import AUDIT_SCHEMA, to_ddl
from tremorlake.sources.tables import Table

# Audit log identifiers for the event load, and the default watermark when none has been recorded.
JOB_ID = "P1"
SOURCE_NAME = "EARTHQUAKES"
INITIAL_WATERMARK = datetime(2026, 1, 1)
INITIAL_WATERMARK_MS = to_epoch_ms(INITIAL_WATERMARK)

SUCCESS, FAILURE = "SUCCESS", "FAILURE"


def is_event_load() -> Column:
    return (F.col("job_id") == JOB_ID) & (F.col("source_name") == SOURCE_NAME)


def succeeded() -> Column:
    return F.col("status").eqNullSafe(SUCCESS)


def next_watermark(max_time: ColumnOrName, step_ms: int = SECOND_MS) -> Column:
    """Return the watermark, in epoch milliseconds, after a batch whose latest event is at `max_time`.

    The watermark is `max_time + step_ms` floored to whole seconds, so the default step skips up to 999 ms.
    A step of zero or less makes the next load overlap this one instead. A time of 0 is treated as unknown.
    """
    max_time = as_column(max_time)
    return F.when(max_time != 0, floor_div(max_time + step_ms, SECOND_MS) * SECOND_MS)


def get_watermarks(audit_df: DataFrame) -> DataFrame:
    """Return the last successful load and the next request's `start_time` for each job and source."""
    success_id = F.when(succeeded(), F.col("load_id"))
    return (
        audit_df.groupBy("job_id", "source_name")
        .agg(
            F.max(success_id).alias("load_id"),
            F.max_by("last_updated_time", success_id).alias("last_updated_time"),
        )
        .withColumn(
            "start_time",
            F.coalesce(
                iso_seconds("last_updated_time"), F.lit(f"{INITIAL_WATERMARK:%Y-%m-%d}")
            ),
        )
    )


@dataclass(frozen=True)
class LoadRun:
    """An in-progress load that has read its watermark but not yet written its audit row."""

    log: Table
    load_id: int
    resume_point: datetime | None

    @classmethod
    def begin(cls, audit_table: Table) -> LoadRun:
        success_id = F.when(is_event_load() & succeeded(), F.col("load_id"))
        last_id, watermark = (
            audit_table.read()
            .agg(F.max("load_id"), F.max_by("last_updated_time", success_id))
            .first()
        )
        return cls(audit_table, (last_id or 0) + 1, watermark)

    @property
    def start_ms(self) -> int:
        return to_epoch_ms(
            (self.resume_point or INITIAL_WATERMARK).replace(microsecond=0)
        )

    def succeed(
        self, rows_added: int, watermark: datetime | None, part: str | None = None
    ) -> DataFrame:
        return self._record(SUCCESS, rows_added, watermark, None, part)

    def fail(self, error: BaseException) -> DataFrame:
        return self._record(FAILURE, 0, None, str(error) or type(error).__name__, None)

    def _record(
        self,
        status: str,
        rows_added: int,
        watermark: datetime | None,
        error: str | None,
        part: str | None,
    ) -> DataFrame:
        values = (
            self.load_id,
            JOB_ID,
            SOURCE_NAME,
            None,
            watermark,
            rows_added,
            status,
            error,
        )
        entry_df = create_small_df(
            self.log.spark, [values], to_ddl(AUDIT_SCHEMA)
        ).withColumn("last_query_time", utc_now())
        return self.log.append(entry_df, part).rows
