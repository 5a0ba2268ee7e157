"""Streaming jobs that relate rows by spatial and temporal proximity.

With the state store, all rows of a hot grid cell would be pinned to one task indefinitely. These jobs keep
the rows in a table instead, and each micro-batch reads back only the days it touches, using regular joins
that can be salted and split to handle skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.geo import has_valid_coordinates
from tremorlake.functions.times import DAY_MS, HOUR_MS, floor_div, epoch_ms_to_timestamp
from tremorlake.operators.joins import (
    filter_to_batch_keys,
    push_down_batch_keys,
    union_all,
)
from tremorlake.operators.proximity import CENTRE_PREFIX, ProximityJoin, ProximityBounds
from tremorlake.operators.skew import estimate_group_sizes, key_hash
from tremorlake.scratch import materialize
from tremorlake.seismology.catalog import (
    MAJOR_MAGNITUDE,
    ORIGIN_COLUMNS,
    select_located_events,
)
from tremorlake.sources.tables import Table
from tremorlake.streaming.jobs import (
    Batch,
    ChangelogTable,
    StreamJob,
    with_batch_id,
    table_with_schema_of,
)

FOLLOWER_REACH = ProximityBounds(km=50, earliest_ms=1, latest_ms=HOUR_MS)
HOT_ID_ROW_THRESHOLD = 1000
SWARM_MAX_GAP_MS = 6 * HOUR_MS
SWARM_MIN_EVENTS = 3

_CELL_COLUMNS = ["cell_lat", "cell_lon"]
_HISTORY_SORT_COLUMNS = ["day", "id", "time"]


class _EventHistory:
    """All rows ingested so far, sorted by day and id within each file to enable data skipping on either."""

    def __init__(self, stream_df: DataFrame, folder: str):
        table = table_with_schema_of(self._marked(stream_df, 0), f"{folder}/history")
        self._ledger = ChangelogTable(
            table,
            lambda rows: rows.repartitionByRange(
                *_HISTORY_SORT_COLUMNS
            ).sortWithinPartitions(*_HISTORY_SORT_COLUMNS),
        )

    @staticmethod
    def _marked(rows: DataFrame, number: int) -> DataFrame:
        return with_batch_id(rows, number).withColumn("day", floor_div("time", DAY_MS))

    def add(self, batch: Batch) -> DataFrame:
        rows = self._marked(batch.rows.distinct(), batch.number)
        return self._ledger.add(
            rows.sortWithinPartitions(*_HISTORY_SORT_COLUMNS), batch
        ).rows

    def around(self, rows: DataFrame, start_ms: Column, end_ms: Column) -> DataFrame:
        """Return the stored rows for every day that overlaps `[start_ms, end_ms]` for any of `rows`."""
        day_col = F.explode(
            F.sequence(floor_div(start_ms, DAY_MS), floor_div(end_ms, DAY_MS))
        )
        # The number of distinct days is bounded, and as literals they are pushed down to the Parquet reader.
        days_sql = ", ".join(
            str(row[0]) for row in rows.select(day_col).distinct().collect()
        )
        return self._ledger.table.read().where(f"day IN ({days_sql or 'NULL'})")


def aftershock_pairs(raw: DataFrame, folder: str) -> StreamJob:
    """Build a job that pairs each major event with nearby events in the following hour."""
    is_major = F.coalesce(F.col("mag") >= MAJOR_MAGNITUDE, F.lit(False))
    events_df = select_located_events(
        raw.where("id IS NOT NULL").withColumn("major", is_major), "major"
    )
    history = _EventHistory(events_df, folder)
    schema = "major_id string, follower_id string, delay_ms bigint"
    pairs_changelog = ChangelogTable(
        Table(raw.sparkSession, f"{folder}/pairs", schema), _aggregate_min_delay
    )

    def process_batch(batch: Batch) -> None:
        max_delay_ms = FOLLOWER_REACH.latest_ms
        nearby_df = history.around(
            history.add(batch),
            F.col("time") - max_delay_ms,
            F.col("time") + max_delay_ms,
        )
        pairs_changelog.add(
            _aggregate_min_delay(_find_batch_matches(nearby_df, batch.number)), batch
        )

    return StreamJob(events_df, folder, process_batch, pairs_changelog.read)


def _find_batch_matches(rows: DataFrame, batch: int) -> DataFrame:
    """Return the matches involving a row from this batch. Major rows with the same origin share one lookup."""
    proximity_join = ProximityJoin.over(rows, FOLLOWER_REACH)
    # Treat each hot id as its own join side to avoid comparing its many revisions with each other.
    hot_ids = (
        estimate_group_sizes(rows, ["id"], HOT_ID_ROW_THRESHOLD, work="pairs").hot
        if proximity_join.is_crowded
        else {}
    )
    side_cols = {
        "is_new": F.col("batch") == batch,
        "hot_id": F.when(key_hash(["id"]).isin(list(hot_ids)), F.col("id")),
    }
    match_condition = (
        "(is_new OR centre_is_new) AND (hot_id = centre_hot_id) IS NOT TRUE"
    )
    rows = rows.withColumns(side_cols)
    join_keys = [*ORIGIN_COLUMNS, "is_new"]
    majors_df = rows.where("major")
    followers_df = (
        proximity_join.join_sides(
            rows,
            majors_df.select(*ORIGIN_COLUMNS, *side_cols).distinct(),
            list(side_cols),
            match_condition,
        )
        .groupBy(
            *[F.col(CENTRE_PREFIX + name).alias(name) for name in join_keys],
            F.col("id").alias("follower_id"),
        )
        .agg(F.expr("min(time - centre_time) AS delay_ms"))
    )
    return followers_df.join(
        majors_df.selectExpr(*join_keys, "id AS major_id"), join_keys
    ).where("major_id != follower_id")


def _aggregate_min_delay(matches: DataFrame) -> DataFrame:
    return matches.groupBy("major_id", "follower_id").agg(
        F.min("delay_ms").alias("delay_ms")
    )


def swarms(raw: DataFrame, folder: str) -> StreamJob:
    """Build a job that sessionizes the events of each one-degree cell into bursts with no gap over six hours.

    Each batch is merged into the stored bursts. Counts are incremental, so a burst can continue indefinitely: a
    changed burst starts from the count of the largest burst merged into it (its core) and adds only the ids not in
    the core. Bursts only grow, so a stored burst contained in a later one is stale and is dropped on compaction.
    """
    events_df = (
        raw.where("id IS NOT NULL AND time IS NOT NULL")
        .where(has_valid_coordinates())
        .selectExpr(
            "int(floor(latitude)) AS cell_lat",
            "int(floor(longitude)) AS cell_lon",
            "id",
            "time",
            "mag",
        )
    )
    history = _EventHistory(events_df, folder)
    schema = "cell_lat int, cell_lon int, first_ms bigint, last_ms bigint, events bigint, max_mag double"
    table = Table(raw.sparkSession, f"{folder}/bursts", schema)
    bursts_changelog = ChangelogTable(
        table, lambda rows: _merge_periods(rows, "events", "max_mag")
    )

    def process_batch(batch: Batch) -> None:
        batch_df = history.add(batch)
        changed_df = materialize(_find_changed_bursts(batch_df, table.read()))
        bursts_changelog.add(
            _with_event_counts(changed_df, batch_df, history, batch.number), batch
        )

    def read_result() -> DataFrame:
        time_cols = [
            epoch_ms_to_timestamp("first_ms").alias("first_event"),
            epoch_ms_to_timestamp("last_ms").alias("last_event"),
        ]
        return (
            bursts_changelog.read()
            .where(F.col("events") >= SWARM_MIN_EVENTS)
            .select(*_CELL_COLUMNS, *time_cols, "events", "max_mag")
        )

    return StreamJob(events_df, folder, process_batch, read_result)


def _find_changed_bursts(batch_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the periods of the bursts that `batch_df` creates, extends or merges.

    Each includes its `max_mag`, its `core`, and the range `known_from` to `known_to` spanned by stored bursts.
    """
    periods_df = batch_df.groupBy(
        *_CELL_COLUMNS, _time_bucket("time").alias("slot")
    ).agg(
        F.min("time").alias("first_ms"),
        F.max("time").alias("last_ms"),
        F.max("mag").alias("max_mag"),
    )
    core_col = F.expr("struct(events, last_ms - first_ms AS length, first_ms, last_ms)")
    existing_df = filter_to_batch_keys(stored, batch_df, _CELL_COLUMNS).selectExpr(
        "*", "first_ms AS known_from", "last_ms AS known_to"
    )
    combined_df = union_all(
        [
            periods_df.withColumn("changed", F.lit(True)),
            existing_df.withColumn("core", core_col),
        ]
    )
    return _merge_periods(
        combined_df, "changed", "max_mag", "core", "known_to", least=["known_from"]
    ).where("changed")


def _with_event_counts(
    bursts_df: DataFrame, batch_df: DataFrame, history: _EventHistory, batch: int
) -> DataFrame:
    """Add the `events` count. Historical rows are shuffled only if they are in a non-core burst or match a candidate id."""
    burst_keys = [*_CELL_COLUMNS, "first_ms"]
    in_core = F.col("time").between(F.col("core.first_ms"), F.col("core.last_ms"))
    slots = bursts_df.withColumn(
        "slot", F.explode(F.sequence(_time_bucket("first_ms"), _time_bucket("last_ms")))
    )
    candidates_df = _placed(batch_df, slots).select(*burst_keys, "id")
    if not (with_core_df := bursts_df.where("core IS NOT NULL")).isEmpty():
        existing_slots_df = slots.where(
            F.col("slot").between(_time_bucket("known_from"), _time_bucket("known_to"))
        )
        non_core_slots_df = existing_slots_df.where(
            ~F.col("slot").between(
                _time_bucket("core.first_ms"), _time_bucket("core.last_ms")
            )
        )
        slot_start_ms = F.col("slot") * SWARM_MAX_GAP_MS
        non_core_df = _placed(
            history.around(non_core_slots_df, slot_start_ms, slot_start_ms).where(
                F.col("batch") < batch
            ),
            non_core_slots_df,
        )
        candidates_df = materialize(
            candidates_df.unionByName(non_core_df.select(*burst_keys, "id")).distinct()
        )
        history_df = history.around(
            with_core_df, F.col("core.first_ms"), F.col("core.last_ms")
        ).where(F.col("batch") < batch)
        matching_df = filter_to_batch_keys(
            push_down_batch_keys(history_df, candidates_df, "id"),
            candidates_df,
            [*_CELL_COLUMNS, "id"],
        )
        core_ids_df = (
            _placed(matching_df, slots)
            .where(in_core)
            .select(*burst_keys, "id")
            .distinct()
        )
        candidates_df = candidates_df.join(
            core_ids_df, [*burst_keys, "id"], "left_anti"
        )
    new_counts_df = candidates_df.groupBy(*burst_keys).agg(
        F.count_distinct("id").alias("gained")
    )
    return bursts_df.join(new_counts_df, burst_keys, "left").withColumn(
        "events", F.zeroifnull("core.events") + F.zeroifnull("gained")
    )


def _placed(rows: DataFrame, slots: DataFrame) -> DataFrame:
    return rows.withColumn("slot", _time_bucket("time")).join(
        slots, [*_CELL_COLUMNS, "slot"]
    )


def _time_bucket(time: str) -> Column:
    """Return the time bucket (slot). Its width is the maximum gap, so rows in the same cell and slot share a burst."""
    return floor_div(time, SWARM_MAX_GAP_MS)


def _merge_periods(
    periods_df: DataFrame, *max_cols: str, least: Sequence[str] = ()
) -> DataFrame:
    """Merge the periods in each cell that overlap or are at most `SWARM_MAX_GAP_MS` apart.

    Periods are slots or bursts, so a cell's window partition grows with its time span, not its event count.
    """
    window = Window.partitionBy(*_CELL_COLUMNS).orderBy("first_ms")
    prev_max_end_ms = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods_df.withColumn(
            "after_pause", F.col("first_ms") - prev_max_end_ms > SWARM_MAX_GAP_MS
        )
        .withColumn("burst", F.count(F.when(F.col("after_pause"), 1)).over(window))
        .groupBy(*_CELL_COLUMNS, "burst")
        .agg(
            *[F.min(name).alias(name) for name in ("first_ms", *least)],
            *[F.max(name).alias(name) for name in ("last_ms", *max_cols)],
        )
        .drop("burst")
    )
