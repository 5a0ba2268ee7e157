"""Link each event to its likely trigger and group the linked events into families."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.times import HOUR_MS
from tremorlake.operators.graph import find_tree_roots
from tremorlake.operators.joins import lookup_join, union_all
from tremorlake.operators.proximity import ProximityJoin, ProximityBounds
from tremorlake.scratch import materialize
from tremorlake.seismology.catalog import ORIGIN_COLUMNS, select_events_with_magnitude

PARENT_KM, PARENT_MS = 30, 12 * HOUR_MS

# If a parent search would exceed this many comparisons per event, one with a shorter lookback runs first.
MAX_SEARCH_COST = 2000
_LOOK_BACK_FACTOR = 32


def assign_families(events: DataFrame) -> DataFrame:
    """Return each event with its parent (likely trigger), root event, generation and family size."""
    catalog = materialize(select_events_with_magnitude(events))
    descendants = find_tree_roots(materialize(find_parent_links(catalog))).toDF(
        "id", "parent_id", "root_id", "generation"
    )
    members = catalog.join(descendants, "id", "left").selectExpr(
        "id",
        "parent_id",
        "coalesce(root_id, id) AS root_id",
        "int(coalesce(generation, 0)) AS generation",
    )
    family_sizes = descendants.groupBy("root_id").agg(
        F.expr("count(*) + 1 AS family_size")
    )
    return lookup_join(members, family_sizes, ["root_id"]).fillna({"family_size": 1})


def find_parent_links(catalog: DataFrame) -> DataFrame:
    """Return (node, parent) edges. A parent is the latest earlier nearby event of equal or greater magnitude.

    In a swarm the parent is almost always very recent, while the full lookback window holds many candidates.
    The search therefore starts with a window short enough to hold few events, and widens it only for
    events that are still unmatched. The first match found is always the latest.
    """
    candidates = catalog
    searches = [_build_parent_search(catalog, PARENT_MS)]
    if searches[0].cost > MAX_SEARCH_COST:
        # Deduplicate events that differ only by id, since only the lowest id can be a parent.
        candidates = materialize(
            catalog.groupBy(*ORIGIN_COLUMNS, "mag").agg(F.min("id").alias("id"))
        )
        searches = [_build_parent_search(candidates, PARENT_MS)]
    while searches[0].cost > MAX_SEARCH_COST and (
        lookback_ms := searches[0].reach.span_ms // _LOOK_BACK_FACTOR
    ):
        searches.insert(0, _build_parent_search(candidates, lookback_ms))
    unmatched, edge_dfs = catalog, []
    for search in searches[:-1]:
        edge_dfs.append(
            materialize(_find_latest_parents(search, unmatched, candidates))
        )
        unmatched = materialize(
            unmatched.join(edge_dfs[-1], F.expr("id = node"), "left_anti")
        )
    return union_all(
        [*edge_dfs, _find_latest_parents(searches[-1], unmatched, candidates)]
    )


def _build_parent_search(candidates: DataFrame, lookback_ms: int) -> ProximityJoin:
    return ProximityJoin.over(candidates, ProximityBounds(PARENT_KM, -lookback_ms, -1))


def _find_latest_parents(
    search: ProximityJoin, children: DataFrame, candidates: DataFrame
) -> DataFrame:
    return (
        search.join(candidates, children, "mag >= centre_mag")
        .groupBy(F.col("centre_id").alias("node"))
        .agg(F.expr("min(struct(-time, id)).id AS parent"))
    )
