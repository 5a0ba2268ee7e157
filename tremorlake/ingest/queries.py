"""Ingestion queries over a data directory. Queries that write use a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.ingest import audit, backfill, load, recovery, revisions, screening
from tremorlake.ingest.date_folders import DatePartitionedTable
from tremorlake.ingest.widths import BatchRejectedError, OverflowPolicy
from tremorlake.sources.inputs import read_input, read_inputs
from tremorlake.sources.schemas import LOAD_TIME_COLUMN
from tremorlake.sources.warehouse import Warehouse


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed from the recorded watermark, and return the rows inserted into the main table."""
    responses_df, audit_df, raw_df = read_inputs(
        spark, data_dir, "feed_responses", "ingest_audit", "quake_raw"
    )
    return load.ingest(
        Warehouse.scratch(spark, main=raw_df, audit=audit_df), responses_df
    ).added.rows.drop(LOAD_TIME_COLUMN)


def ingest_audit_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing batch, and return the resulting audit row with its status message."""
    batch_df, audit_df, raw_df = read_inputs(
        spark, data_dir, "quake_landing", "ingest_audit", "quake_raw"
    )
    result = load.load_batch(
        Warehouse.scratch(spark, landing=batch_df, main=raw_df, audit=audit_df),
        batch_df,
    )
    return result.entry.drop("last_query_time").withColumn(
        "message", F.lit(result.message)
    )


def ingest_strict_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load twice with column widths enforced: first reject a batch with overlong rows, then quarantine those rows."""
    responses_df, audit_df, raw_df = read_inputs(
        spark, data_dir, "feed_responses", "ingest_audit", "quake_raw"
    )
    warehouse = Warehouse.scratch(spark, main=raw_df, audit=audit_df)

    def run_attempt(attempt_number: int, overflow_policy: OverflowPolicy) -> DataFrame:
        try:
            width_check = load.ingest(
                warehouse, responses_df, long_texts=overflow_policy
            ).widths
        except BatchRejectedError as error:
            width_check = error.widths
        return (
            warehouse.audit.read()
            .orderBy(F.desc("load_id"))
            .limit(1)
            .selectExpr(
                f"{attempt_number} AS attempt",
                "load_id",
                "status",
                f"{width_check.batch_rows}L AS batch_rows",
                f"{width_check.too_long_rows}L AS too_long_rows",
                "bigint(new_rows_ingested) AS new_rows_ingested",
                "last_updated_time",
                f"{warehouse.main.read().count()}L AS main_rows",
            )
        )

    return run_attempt(1, "refuse").unionByName(run_attempt(2, "set_aside"))


def ingest_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the archived feed as one load per day, and return the audit trail."""
    audit_df = backfill.replay_daily(
        Warehouse.scratch(spark), read_input(spark, data_dir, "feed_responses")
    )
    return audit_df.selectExpr(
        "load_id",
        "CAST(last_query_time AS date) AS run_date",
        "status",
        "new_rows_ingested",
        "last_updated_time",
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after each write and restart it, to show that no rows are lost or duplicated."""
    batch_df, raw_df = read_inputs(spark, data_dir, "quake_landing", "quake_raw")
    return recovery.simulate_restarts(Warehouse.scratch(spark, main=raw_df), batch_df)


def landing_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing rows whose id is not in the main table, and return them."""
    batch_df, raw_df = read_inputs(spark, data_dir, "quake_landing", "quake_raw")
    return load.insert_new(
        Warehouse.scratch(spark, main=raw_df).main, batch_df
    ).rows.drop(LOAD_TIME_COLUMN)


def merge_latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landing batch, keeping the latest revision of each event, and return the merged table."""
    batch_df, raw_df = read_inputs(spark, data_dir, "quake_landing", "quake_raw")
    merged_df = revisions.merge_revisions(
        Warehouse.scratch(spark, main=raw_df), batch_df
    )
    output_cols = (
        "time",
        "updated",
        "mag",
        "place",
        "alert",
        "status",
        "felt",
        "mmi",
        "latitude",
        "longitude",
        "depth",
    )
    return merged_df.select("id", "action", *output_cols)


def date_folder_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the main table by event date, load the landing batch, and report which partitions changed."""
    batch_df, raw_df = read_inputs(spark, data_dir, "quake_landing", "quake_raw")
    partitioned_table = DatePartitionedTable(
        spark, Warehouse.scratch(spark).folder("raw", "main_by_date")
    )
    partitioned_table.append(raw_df)
    return partitioned_table.load(batch_df)


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark for each job and source, from its last successful audit row."""
    return audit.get_watermarks(read_input(spark, data_dir, "ingest_audit"))


def next_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's landing row count, next watermark and skipped milliseconds."""
    return screening.watermarks_by_network(read_input(spark, data_dir, "quake_landing"))


def strict_load_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per network, the rows a SQL NOT IN load would insert and the rows a null id would block."""
    return screening.strict_preflight(
        *read_inputs(spark, data_dir, "quake_landing", "quake_raw")
    )


def landing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest rows of the landing batch, with its total row count."""
    return screening.preview(read_input(spark, data_dir, "quake_landing"))


def ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newer revisions in the landing batch that the insert-only load discards."""
    return revisions.newer_revisions(
        *read_inputs(spark, data_dir, "quake_raw", "quake_landing")
    )


def late_events_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving events that a daily load with an event-time watermark would miss."""
    return backfill.find_missed_late_events(
        read_input(spark, data_dir, "feed_responses")
    )


def approx_known_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a Bloom filter of the loaded ids, and check the landing batch against it."""
    batch_df, raw_df = read_inputs(spark, data_dir, "quake_landing", "quake_raw")
    bloom_filter = screening.KnownIdBloomFilter(
        Warehouse.scratch(spark).table("admin", "known_ids")
    )
    bloom_filter.rebuild(raw_df)
    return bloom_filter.screen(batch_df)
