"""Count the aftershocks of major events.

In a swarm, too many events are in range of a major event to compare pairwise. In that case, grid cells are
repeatedly subdivided into bounding boxes, each summarized by its bounds and event count. Boxes fully in range
are counted in bulk, boxes out of range are pruned, and only partially overlapping boxes are searched further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.geo import AXES
from tremorlake.functions.times import DAY_MS, HOUR_MS
from tremorlake.operators.joins import lookup_join, union_all
from tremorlake.operators.proximity import (
    CENTRE_PREFIX,
    ProximityJoin,
    ProximityBounds,
    cell_join,
    estimate_cell_sizes,
)
from tremorlake.scratch import materialize_counted, materialize_observed
from tremorlake.seismology.catalog import (
    MAJOR_MAGNITUDE,
    ORIGIN_COLUMNS,
    select_events_with_magnitude,
)

AFTERSHOCK_REACH = ProximityBounds(km=50, earliest_ms=1, latest_ms=72 * HOUR_MS)

# Cost of one more subdivision, in pairwise event comparisons: a fixed cost for its passes, and a cost per box probe.
CUT_COST, CUT_COST_PER_VISIT = 100_000_000, 2000

_SHOCK_COLUMNS = [*ORIGIN_COLUMNS, "mag"]
_CENTRE_COLUMNS = [CENTRE_PREFIX + name for name in _SHOCK_COLUMNS]


def count_aftershocks(
    events: DataFrame, bounds: ProximityBounds = AFTERSHOCK_REACH
) -> DataFrame:
    """Count the smaller events that follow each major event within `bounds`."""
    is_major = F.col("mag") >= MAJOR_MAGNITUDE
    catalog, major_count = materialize_counted(
        select_events_with_magnitude(events), is_major
    )
    major_events = catalog.where(is_major)
    # Deduplicate major events that differ only by id so they share one search.
    aftershock_stats = (
        _find_aftershocks(
            catalog,
            major_events.select(*_SHOCK_COLUMNS).distinct(),
            major_count,
            bounds,
        )
        .withColumn("delay", F.expr("low_time - centre_time"))
        .groupBy(*[F.col(CENTRE_PREFIX + name).alias(name) for name in _SHOCK_COLUMNS])
        .agg(
            F.sum("events").alias("aftershocks"),
            F.sum(F.when(F.col("delay") <= DAY_MS, F.col("events"))).alias(
                "first_day_aftershocks"
            ),
            F.max("high_mag").alias("max_aftershock_mag"),
            F.min("delay").alias("first_delay_ms"),
        )
    )
    return (
        lookup_join(major_events, aftershock_stats, _SHOCK_COLUMNS)
        .drop(*ORIGIN_COLUMNS)
        .fillna(0, ["aftershocks", "first_day_aftershocks"])
    )


def _find_aftershocks(
    catalog: DataFrame,
    major_events: DataFrame,
    major_count: int,
    bounds: ProximityBounds,
) -> DataFrame:
    """Return a row per matching box or single aftershock: the centre columns, `events`, `low_time` and `high_mag`."""
    proximity = ProximityJoin.over(catalog, bounds)
    grid, cell_sizes = proximity.grid, proximity.sizes
    indexed_events = grid.place(catalog)
    probes = proximity.cover(major_events)
    box_matches = []
    estimated_savings = major_count * (cell_sizes.crowding - CUT_COST_PER_VISIT)
    while estimated_savings > CUT_COST and grid.span_ms > 1:
        grid = grid.finer()
        indexed_events = indexed_events.withColumn(
            "box",
            F.xxhash64("cell", grid.cell(), _magnitude_bucket(cuts=len(box_matches))),
        )
        # Salt the probe side: a cell has few boxes but may have many probes.
        candidate_boxes, (estimated_savings,) = materialize_observed(
            cell_join(
                probes,
                _compute_bounding_boxes(indexed_events),
                cell_sizes,
                _may_contain_aftershocks(bounds),
            ).withColumn("whole", _contains_only_aftershocks(bounds)),
            F.expr(f"coalesce(sum(if(whole, 0D, events - {CUT_COST_PER_VISIT})), 0)"),
        )
        box_matches.append(
            candidate_boxes.where("whole").select(
                *_CENTRE_COLUMNS, "events", "low_time", "high_mag"
            )
        )
        probes = candidate_boxes.where("NOT whole").selectExpr(
            *_CENTRE_COLUMNS, "box AS cell"
        )
        indexed_events = indexed_events.drop("cell").withColumnRenamed("box", "cell")
        cell_sizes = estimate_cell_sizes(indexed_events)
    event_matches = cell_join(
        indexed_events, probes, cell_sizes, F.expr("mag < centre_mag") & bounds.holds()
    )
    return union_all(
        [
            *box_matches,
            event_matches.selectExpr(
                *_CENTRE_COLUMNS, "1L AS events", "time AS low_time", "mag AS high_mag"
            ),
        ]
    )


def _magnitude_bucket(cuts: int) -> Column:
    """Bucket events by magnitude. Non-major events share one bucket; each subdivision halves the others' width."""
    return F.greatest(F.floor((F.col("mag") - MAJOR_MAGNITUDE) * 2**cuts), F.lit(-1))


def _compute_bounding_boxes(indexed_events: DataFrame) -> DataFrame:
    lower_bounds = [F.min(name).alias(f"low_{name}") for name in _SHOCK_COLUMNS]
    upper_bounds = [F.max(name).alias(f"high_{name}") for name in _SHOCK_COLUMNS]
    return indexed_events.groupBy("cell", "box").agg(
        F.count("*").alias("events"), *lower_bounds, *upper_bounds
    )


def _may_contain_aftershocks(bounds: ProximityBounds) -> Column:
    """Check whether a bounding box could contain an aftershock of the centre event."""
    min_offsets = [
        f"greatest(low_{axis} - centre_{axis}, centre_{axis} - high_{axis}, 0)"
        for axis in AXES
    ]
    overlaps_time_range = f"high_time - centre_time >= {bounds.earliest_ms} AND low_time - centre_time <= {bounds.latest_ms}"
    return F.expr(
        f"low_mag < centre_mag AND {overlaps_time_range}"
    ) & _is_within_distance(min_offsets, bounds)


def _contains_only_aftershocks(bounds: ProximityBounds) -> Column:
    """Check whether a box holds only aftershocks of the centre event, with all or none in the first 24 hours."""
    max_offsets = [
        f"greatest(centre_{axis} - low_{axis}, high_{axis} - centre_{axis})"
        for axis in AXES
    ]
    within_time_range = f"low_time - centre_time >= {bounds.earliest_ms} AND high_time - centre_time <= {bounds.latest_ms}"
    all_or_none_on_first_day = (
        f"high_time - centre_time <= {DAY_MS} OR low_time - centre_time > {DAY_MS}"
    )
    return F.expr(
        f"high_mag < centre_mag AND {within_time_range} AND ({all_or_none_on_first_day})"
    ) & _is_within_distance(max_offsets, bounds)


def _is_within_distance(offsets: list[str], bounds: ProximityBounds) -> Column:
    return (
        F.expr(" + ".join(f"{offset} * {offset}" for offset in offsets))
        <= bounds.chord * bounds.chord
    )
