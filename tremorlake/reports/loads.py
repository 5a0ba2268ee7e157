"""Reports on load reliability, completeness and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.times import DAY_MS, utc_date
from tremorlake.ingest.audit import FAILURE, is_event_load, succeeded
from tremorlake.operators.joins import union_all
from tremorlake.operators.ordered import previous_non_null, ordered_groups, row_number
from tremorlake.operators.quantiles import nearest_rank, value_ranks
from tremorlake.sources.schemas import LOAD_TIME_COLUMN


def summarize_job_health(audit_df: DataFrame) -> DataFrame:
    """Summarize failures, failure streaks and watermark regressions per job and source."""
    job_keys = ["job_id", "source_name"]
    runs_df = audit_df.select(
        *job_keys,
        "load_id",
        succeeded().alias("succeeded"),
        F.col("status").eqNullSafe(FAILURE).alias("failed"),
        F.when(succeeded(), F.col("new_rows_ingested")).alias("added"),
        F.when(succeeded(), F.col("last_updated_time")).alias("point"),
    )
    return (
        ordered_groups(runs_df, job_keys, ["load_id"])
        .scan(run=row_number(), point_before=previous_non_null("point"))
        .scan(streak_after=previous_non_null(F.expr("if(failed, NULL, run)")))
        .rows()
        .groupBy(*job_keys)
        .agg(
            F.count("*").alias("runs"),
            F.count_if("succeeded").alias("successes"),
            F.count_if("failed").alias("failures"),
            F.expr("coalesce(sum(added), 0) AS rows_ingested"),
            F.expr(
                "max(if(failed, run - coalesce(streak_after, 0), 0)) AS longest_failure_streak"
            ),
            F.expr("count(*) - max(if(succeeded, run, 0)) AS runs_since_success"),
            F.expr("count_if(point < point_before) AS regressions"),
        )
    )


def reconcile_row_counts(audit_df: DataFrame, main_df: DataFrame) -> DataFrame:
    """Reconcile the event load's daily row counts in the audit log against the main table."""
    runs_df = audit_df.where(is_event_load()).select(
        F.col("last_query_time").cast("date").alias("load_date"),
        succeeded().alias("succeeded"),
        "new_rows_ingested",
    )
    return (
        union_all(
            [
                runs_df,
                main_df.select(
                    utc_date(LOAD_TIME_COLUMN).alias("load_date"),
                    F.lit(True).alias("stored"),
                ),
            ]
        )
        .groupBy("load_date")
        .agg(
            F.expr("count_if(succeeded) AS successful_runs"),
            F.expr("count_if(NOT succeeded) AS other_runs"),
            F.expr(
                "coalesce(sum(if(succeeded, new_rows_ingested, 0)), 0) AS logged_rows"
            ),
            F.count("stored").alias("stored_rows"),
        )
        .withColumn("difference", F.expr("stored_rows - logged_rows"))
    )


def compute_load_latency(main_df: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per load date, from event time to each revision's first load."""
    latency_df = (
        main_df.where("time IS NOT NULL")
        .groupBy("id", "time", "updated")
        .agg(F.min(LOAD_TIME_COLUMN).alias("loaded"))
        .select(
            utc_date("loaded").alias("load_date"),
            (F.unix_millis("loaded") - F.col("time")).alias("delay"),
        )
    )
    return (
        value_ranks(latency_df, ["load_date"], "delay", repetitive=False)
        .groupBy("load_date")
        .agg(
            F.max("total").alias("row_count"),
            nearest_rank("delay", 50).alias("p50_ms"),
            nearest_rank("delay", 95).alias("p95_ms"),
            F.max("delay").alias("max_ms"),
            F.expr(f"sum(if(delay > {DAY_MS}, copies, 0)) AS over_one_day"),
        )
    )
