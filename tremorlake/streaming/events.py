"""Streaming jobs that keep a small, fixed amount of state per event, revision or day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import attributes
from tremorlake.functions.times import (
    DAY_MS,
    HOUR_MS,
    floor_div,
    epoch_ms_to_timestamp,
    utc_date,
)
from tremorlake.models.dimensions import deduplicate_magnitude_types
from tremorlake.models.fact import fact_rows, fact_seismic_event
from tremorlake.models.staging import stage
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.latest import latest_rows
from tremorlake.places.gazetteer import with_country
from tremorlake.quality.suites import RAW_RULES
from tremorlake.seismology.catalog import MAJOR_MAGNITUDE
from tremorlake.sources.schemas import LOAD_TIME_COLUMN
from tremorlake.streaming import jobs
from tremorlake.streaming.jobs import StreamJob

REVISION_KEY = ("id", "time", "updated")
WINDOW_MS, SLIDE_MS = DAY_MS, 6 * HOUR_MS
SERIOUS_ALERT_LEVELS = ("orange", "red")

_WINDOWS_PER_BLOCK = 8


def drop_replays(raw: DataFrame, folder: str) -> StreamJob:
    """Build a job that deduplicates event revisions, regardless of how often or how late they are replayed."""
    revisions_df = raw.where("id IS NOT NULL").select(
        *REVISION_KEY,
        epoch_ms_to_timestamp("time").alias("event_timestamp"),
        "mag",
        "place",
        "alert",
        "status",
    )
    return jobs.build_append_job(
        jobs.deduplicate_stream(revisions_df, REVISION_KEY), folder
    )


def upsert_fact(raw: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts into the event fact table. Rows retain `updated` so stale revisions are ignored."""
    staged_df = stage(raw, "seismic_event")
    fact_table = jobs.ChangelogTable(
        jobs.table_with_schema_of(fact_rows(staged_df, keep=["updated"]), folder),
        lambda df: latest_rows(df, ["event_id"], ["event_timestamp", "updated"]),
    )

    def upsert_batch(batch: jobs.Batch) -> None:
        fact_table.add(
            fact_seismic_event(batch.rows, keep=["updated"], read_once=True), batch
        )

    return StreamJob(
        staged_df, folder, upsert_batch, lambda: fact_table.read().drop("updated")
    )


def build_serious_alerts_job(
    raw: DataFrame, magnitude_types_df: DataFrame, countries_df: DataFrame, folder: str
) -> StreamJob:
    """Build a job that writes one notification per serious revision, enriched with country and magnitude type."""
    reason = (
        F.when(F.lower("alert").isin(*SERIOUS_ALERT_LEVELS), "alert")
        .when(F.col("tsunami") == 1, "tsunami")
        .when(F.col("mag") >= MAJOR_MAGNITUDE, "magnitude")
    )
    magnitude_code = attributes.magnitude_code().alias("magnitude_type_code")
    flagged_df = raw.select(
        *REVISION_KEY, reason.alias("reason"), "mag", "place", magnitude_code
    )
    deduplicated_df = jobs.deduplicate_stream(
        flagged_df.where("id IS NOT NULL AND reason IS NOT NULL"), REVISION_KEY
    )
    enriched_df = lookup_join(
        with_country(deduplicated_df, countries_df),
        deduplicate_magnitude_types(magnitude_types_df),
        ["magnitude_type_code"],
    )
    return jobs.build_append_job(enriched_df.drop("magnitude_type_code"), folder)


def alert_escalations(raw: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks revisions that raise an event's alert above all of its previous levels.

    Escalations are derived from the time each level was first reached, so state is a few numbers per
    event. If a late revision changes one of these times, the event's escalations are recomputed and upserted.
    """
    ranks = range(1, len(attributes.ALERT_LEVELS) + 1)
    first_reached_times = F.array(
        *[F.min(F.when(F.col("rank") >= rank, F.col("updated"))) for rank in ranks]
    )
    escalations_df = (
        raw.select("id", "updated", attributes.alert_rank().alias("rank"))
        .dropna()
        .groupBy("id")
        .agg(
            F.array_compact(first_reached_times).alias("reached"),
            F.expr("min(rank) < max(rank) AS varies"),
        )
        # An event whose alert level has never changed has no escalations to emit or retract.
        .where("varies")
        .select("id", _find_escalations(F.col("reached")).alias("escalations"))
    )
    return jobs.build_upsert_job(escalations_df, ["id"], folder).showing(
        "id", F.inline("escalations")
    )


def _find_escalations(first_reached_times: Column) -> Column:
    """Return an array of an event's escalations. Its rank at any time is the number of levels reached by then."""

    def build_escalation(updated_ms: Column) -> Column:
        return F.struct(
            updated_ms.alias("updated"),
            F.size(
                F.filter(
                    first_reached_times, lambda reached_ms: reached_ms < updated_ms
                )
            ).alias("from_rank"),
            F.size(
                F.filter(
                    first_reached_times, lambda reached_ms: reached_ms <= updated_ms
                )
            ).alias("to_rank"),
            (updated_ms - first_reached_times[0]).alias("since_first_ms"),
        )

    return F.transform(
        F.array_remove(F.array_distinct(first_reached_times), first_reached_times[0]),
        build_escalation,
    )


def band_windows(raw: DataFrame, folder: str) -> StreamJob:
    """Build a job for exact distinct event counts per magnitude band, in 24-hour windows sliding every six hours."""

    def aggregate_windows(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("window", "magnitude_band")
        return grouped.agg(
            F.sum("events").alias("events"), F.max("max_mag").alias("max_mag")
        )

    start_ms = F.col("window") * SLIDE_MS
    return jobs.build_aggregate_job(
        _compute_window_changes(raw), aggregate_windows, folder
    ).showing(
        epoch_ms_to_timestamp(start_ms).alias("window_start"),
        epoch_ms_to_timestamp(start_ms + WINDOW_MS).alias("window_end"),
        "magnitude_band",
        "events",
        "max_mag",
    )


def _compute_window_changes(raw: DataFrame) -> DataFrame:
    """Emit a row per event in the batch and `window` containing it. `events` is 1 if new to the window, else 0.

    Windows are indexed from the Unix epoch. State holds the batch ID in which an event first appeared in each one.
    It is keyed by blocks of consecutive windows, so most rows update one state entry instead of four.
    """
    last_window = floor_div("time", SLIDE_MS)
    events_df = raw.where("id IS NOT NULL AND time IS NOT NULL").select(
        "id",
        "mag",
        attributes.magnitude_band().alias("magnitude_band"),
        (last_window - WINDOW_MS // SLIDE_MS + 1).alias("first_window"),
        last_window.alias("last_window"),
        jobs.current_batch_id().alias("batch"),
    )

    def build_change_sql(offset: int) -> str:
        window = f"block * {_WINDOWS_PER_BLOCK} + {offset}"
        in_window = f"{window} BETWEEN first_window AND last_window"
        is_new = f"min(if({in_window}, batch, NULL)) = max(batch)"
        return f"struct({window} AS window, bigint({is_new}) AS events, max(if({in_window}, mag, NULL)) AS max_mag)"

    blocks = F.sequence(
        floor_div("first_window", _WINDOWS_PER_BLOCK),
        floor_div("last_window", _WINDOWS_PER_BLOCK),
    )
    return (
        events_df.withColumn("block", F.explode(blocks))
        .groupBy("block", "magnitude_band", "id")
        .agg(
            F.expr(
                f"array({', '.join(map(build_change_sql, range(_WINDOWS_PER_BLOCK)))}) AS changes"
            )
        )
        .select("magnitude_band", F.inline("changes"))
        .where("events IS NOT NULL")
    )


def quality_monitor(raw: DataFrame, folder: str) -> StreamJob:
    """Build a job that counts the rows violating each type of data quality rule, per load date."""
    failure_conditions = {
        rule_type: " OR ".join(check.suspect for check in checks)
        for rule_type, checks in RAW_RULES.items()
    }
    failure_conditions["small"] = f"mag < {attributes.MIN_MAGNITUDE}"
    failure_conditions["failing"] = " OR ".join(failure_conditions.values())
    counts_df = raw.groupBy(utc_date(LOAD_TIME_COLUMN).alias("load_date")).agg(
        F.count("*").alias("row_count"),
        *[
            F.expr(f"count_if({condition}) AS {rule_type}_rows")
            for rule_type, condition in failure_conditions.items()
        ],
    )
    return jobs.build_upsert_job(counts_df, ["load_date"], folder)
