"""Shared utilities for streaming jobs: query startup, state management and exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorlake.operators.latest import latest_rows
from tremorlake.scratch import temporary_scratch
from tremorlake.session import (
    default_settings,
    get_listing_settings,
    get_single_machine_settings,
)
from tremorlake.sources.tables import BASE, Table, WriteResult

# State never expires, so use RocksDB to keep it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch. A batch replayed after a restart has the same number and name."""

    rows: DataFrame
    number: int
    name: str


@dataclass(frozen=True)
class ChangelogTable:
    """A merge-on-read streaming sink. Each batch appends its changes, and `fold` merges them into current rows.

    Write cost is therefore proportional to batch size. Every `compact_every` batches, the changes are
    compacted if they exceed `compact_share` of the table's size, which limits write amplification.
    `fold` must accept its own output and leave the changes of a single batch unmodified.
    """

    table: Table
    fold: Callable[[DataFrame], DataFrame]
    compact_every: int = 100
    compact_share: float = 0.25

    def add(self, changes_df: DataFrame, batch: Batch) -> WriteResult:
        # Compact before appending a new batch, never after, so only batches that can't be replayed are merged.
        if (
            batch.number % self.compact_every == 0
            and not self.table.part(batch.name).exists()
        ):
            if (
                self.table.part(BASE).size()
                < (1 - self.compact_share) * self.table.location.size()
            ):
                self.table.replace(self.read())
        return self.table.append(changes_df, batch.name)

    def read(self) -> DataFrame:
        df = self.table.read()
        return self.fold(df) if len(self.table.location.names()) > 1 else df


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that passes each micro-batch of new or updated `rows` to `write`, checkpointing in `folder`.

    `result` reads the output written so far. It works from any process, whether or not the job is running.
    """

    rows: DataFrame
    folder: str
    write: Callable[[Batch], object]
    result: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'). If unset, process available data and stop."""
        spark = self.rows.sparkSession
        writer = self.rows.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/_checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with default_settings(
            spark,
            STATE_SETTINGS
            | get_listing_settings(spark)
            | get_single_machine_settings(spark),
        ):
            return writer.foreachBatch(self._write_batch).start()

    def run(self, every: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return its result."""
        self.start(every).awaitTermination()
        return self.result()

    def showing(self, *columns: Column | str) -> StreamJob:
        """Return a copy of the job that selects `columns` from its result."""
        return replace(self, result=lambda: self.result().select(*columns))

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_scratch():
            self.write(Batch(batch_df, batch_id, f"batch-{batch_id:08d}-{query_id}"))


def table_with_schema_of(df: DataFrame, folder: str) -> Table:
    """Return a table in `folder` with the schema of `df`."""
    return Table(
        df.sparkSession,
        folder,
        ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes),
    )


def build_append_job(stream_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends each row of the stream exactly once."""
    table = table_with_schema_of(stream_df, folder)
    return StreamJob(
        stream_df,
        folder,
        lambda batch: table.append(batch.rows, batch.name),
        table.read,
    )


def build_aggregate_job(
    stream_df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame], folder: str
) -> StreamJob:
    """Build a job that aggregates the stream incrementally. `aggregate_fn` must support partial aggregation."""
    changelog = ChangelogTable(table_with_schema_of(stream_df, folder), aggregate_fn)
    return StreamJob(
        stream_df,
        folder,
        lambda batch: changelog.add(aggregate_fn(batch.rows), batch),
        changelog.read,
    )


def build_upsert_job(
    stream_df: DataFrame, keys: Sequence[str], folder: str
) -> StreamJob:
    """Build a job that upserts the output of a streaming aggregation by `keys`, keeping the latest batch's row."""
    changelog = ChangelogTable(
        table_with_schema_of(with_batch_id(stream_df, 0), folder),
        lambda changes_df: latest_rows(changes_df, keys, ["batch"]),
    )
    job = StreamJob(
        stream_df,
        folder,
        lambda batch: changelog.add(with_batch_id(batch.rows, batch.number), batch),
        changelog.read,
    )
    return job.showing(*stream_df.columns)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", F.lit(batch_id).cast("bigint"))


def current_batch_id() -> Column:
    """Return the current micro-batch ID, which is strictly increasing, unlike wall-clock time.

    Spark exposes it as a task local property but has no SQL function for it.
    """

    def get_batch_ids(placeholder: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")),
            len(placeholder),
        )

    return F.arrow_udf(get_batch_ids, "bigint")(F.lit(True))


def track_keys(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` and add an `is_new` flag for keys first seen in the current batch.

    Streaming `dropDuplicates` would send every duplicate of a hot key to one task. An aggregation combines
    them before the shuffle.
    """
    with_batch_df = stream_df.withColumn("batch", current_batch_id())
    return with_batch_df.groupBy(*keys).agg(
        *aggregates, F.expr("min(batch) = max(batch) AS is_new")
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears."""
    value_columns = [name for name in stream_df.columns if name not in keys]
    tracked_df = track_keys(
        stream_df, keys, F.first(F.struct(*value_columns)).alias("others")
    )
    return tracked_df.where("is_new").select(*keys, "others.*")
