"""Decluster the catalog into mainshocks, foreshocks and aftershocks.

In descending order of magnitude, an event is a mainshock unless a previously selected mainshock is in range.
This module reproduces that greedy order exactly, without a sequential scan of all events or enumerating all
neighbouring pairs: each iteration selects events guaranteed to be mainshocks and removes their neighbours.
Mainshocks are never in range of each other, so each event matches only a few, even in a dense swarm.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.times import HOUR_MS
from tremorlake.operators import kernels
from tremorlake.operators.joins import union_all
from tremorlake.operators.latest import top_rows
from tremorlake.operators.ordered import ordered_groups, row_number
from tremorlake.operators.proximity import (
    CENTRE_PREFIX,
    Grid,
    ProximityJoin,
    ProximityBounds,
)
from tremorlake.operators.skew import max_group_rows
from tremorlake.scratch import materialize, materialize_counted
from tremorlake.seismology.catalog import select_events_with_magnitude

DECLUSTER_REACH = ProximityBounds(
    km=30, earliest_ms=-12 * HOUR_MS, latest_ms=12 * HOUR_MS
)

_ALL_TIME_MS = 2**60
_TILE_EDGE = 32 * DECLUSTER_REACH.chord
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


def _strongest_first_order() -> list[Column | str]:
    return [F.desc("mag"), "time", "id"]


def _rank(prefix: str = "") -> str:
    return f"struct(-{prefix}mag AS weakness, {prefix}time AS time, {prefix}id AS id)"


def decluster(events: DataFrame) -> DataFrame:
    """Label each located event with its role and the highest-ranked mainshock in range."""
    catalog = materialize(select_events_with_magnitude(events))
    proximity = ProximityJoin.over(catalog, DECLUSTER_REACH)
    local_maxima = materialize(_find_local_maxima(catalog, proximity))
    # Most events have no neighbours, so exclude them after the first pass.
    isolated_events = local_maxima.where("alone").selectExpr(
        "id", "id AS mainshock_id", "'mainshock' AS role"
    )
    clustered_events = materialize(catalog.join(isolated_events, "id", "left_anti"))
    role_expr = "CASE WHEN id = main.id THEN 'mainshock' WHEN time < main.time THEN 'foreshock' ELSE 'aftershock' END"
    return (
        proximity.join(
            clustered_events,
            _find_mainshocks(
                clustered_events, local_maxima.where("NOT alone"), proximity
            ),
        )
        .groupBy("id", "time")
        .agg(F.expr(f"min({_rank(CENTRE_PREFIX)}) AS main"))
        .selectExpr("id", "main.id AS mainshock_id", f"{role_expr} AS role")
        .unionByName(isolated_events)
    )


def _find_mainshocks(
    catalog: DataFrame, initial_mainshocks: DataFrame, proximity: ProximityJoin
) -> DataFrame:
    """Find mainshocks by alternating a join, which resolves most events, with a tile sweep for remaining chains."""
    unresolved = catalog
    mainshock_dfs = [initial_mainshocks]
    while True:
        unresolved, unresolved_count = materialize_counted(
            proximity.join(unresolved, mainshock_dfs[-1], how="left_anti")
        )
        if unresolved_count == 0:
            return union_all(df.select(catalog.columns) for df in mainshock_dfs)
        iteration = len(mainshock_dfs)
        mainshock_dfs.append(
            materialize(
                _sweep_tiles(unresolved, iteration)
                if iteration % 2
                else _find_local_maxima(unresolved, proximity)
            )
        )


def _find_local_maxima(unresolved: DataFrame, proximity: ProximityJoin) -> DataFrame:
    """Return events that outrank all their neighbours, flagging those without neighbours as `alone`.

    In a small enough cell all events are neighbours, so only the top-ranked one needs to be checked.
    """
    fine_grid = Grid(
        0.999 * DECLUSTER_REACH.chord / math.sqrt(3), DECLUSTER_REACH.latest_ms
    )
    candidates = top_rows(
        unresolved, [fine_grid.cell()], _strongest_first_order(), 1, "rank"
    ).drop("rank")
    is_outranked = (
        f"bool_or(mag >= {CENTRE_PREFIX}mag AND {_rank()} < {_rank(CENTRE_PREFIX)})"
    )
    return (
        proximity.join(unresolved, candidates)
        .groupBy(
            *[F.col(CENTRE_PREFIX + name).alias(name) for name in unresolved.columns]
        )
        .agg(F.expr(f"{is_outranked} AS beaten"), F.expr("count(*) = 1 AS alone"))
        .where("NOT beaten")
        .drop("beaten")
    )


def _sweep_tiles(unresolved: DataFrame, iteration: int) -> DataFrame:
    """Return the mainshocks that can be resolved within spatial tiles, each scanned in rank order by one task.

    An event depends only on higher-ranked events, so an oversized tile resolves its top-ranked rows and
    defers the rest to later iterations. Tiles are about 1,000 km wide regardless of event count, and are shifted
    on each iteration so that a chain of events does not remain on a tile boundary.
    """
    max_tile_rows = max_group_rows(unresolved.sparkSession)
    tile_grid = Grid(
        _TILE_EDGE, _ALL_TIME_MS, shift=0.25 + iteration * _GOLDEN_RATIO % 0.5
    )
    replicated_events = tile_grid.cover(unresolved, DECLUSTER_REACH).withColumn(
        "inner", F.col("cell") == F.xxhash64(tile_grid.cell())
    )
    ranked_events = (
        ordered_groups(replicated_events, ["cell"], _strongest_first_order())
        .scan(rank=row_number())
        .rows()
    )
    sweep_tile = kernels.sweep_tile
    chord = DECLUSTER_REACH.chord
    span_ms = DECLUSTER_REACH.latest_ms
    columns = unresolved.columns
    return (
        ranked_events.where(F.col("rank") <= max_tile_rows)
        .groupBy("cell")
        .applyInPandas(
            lambda tile_pdf: sweep_tile(tile_pdf, chord, span_ms)[columns],
            unresolved.schema,
        )
    )
