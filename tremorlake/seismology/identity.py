"""Entity resolution for earthquakes reported under multiple ids, which a load keyed on id cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.geo import great_circle_km, squared_chord
from tremorlake.functions.text import distinct_list_items, split_and_trim
from tremorlake.functions.times import SECOND_MS
from tremorlake.operators.graph import connected_components
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.proximity import CENTRE_PREFIX, ProximityJoin, ProximityBounds
from tremorlake.scratch import materialize
from tremorlake.seismology.catalog import select_located_events

DUPLICATE_REACH = ProximityBounds(
    km=100, earliest_ms=-16 * SECOND_MS, latest_ms=16 * SECOND_MS
)


def find_duplicate_reports(
    events: DataFrame, bounds: ProximityBounds = DUPLICATE_REACH
) -> DataFrame:
    """Return pairs of events from different networks that are close enough in space and time to be duplicates."""
    reports = materialize(
        select_located_events(
            events.where("net IS NOT NULL").withColumn("net", F.lower("net")),
            "net",
            "ids",
        )
    )
    pairs = ProximityJoin.over(reports, bounds).join_sides(
        reports, reports, ["net"], "centre_net < net"
    )
    event_references_centre = F.array_contains(
        split_and_trim("ids"), F.col("centre_id")
    )
    centre_references_event = F.array_contains(
        split_and_trim("centre_ids"), F.col("id")
    )
    return pairs.select(
        F.least("id", "centre_id").alias("id_a"),
        F.greatest("id", "centre_id").alias("id_b"),
        F.expr("abs(time - centre_time) AS gap_ms"),
        great_circle_km(squared_chord(CENTRE_PREFIX)).alias("distance_km"),
        F.coalesce(
            event_references_centre | centre_references_event, F.lit(False)
        ).alias("already_linked"),
    )


def resolve_alias_groups(raw_events: DataFrame) -> DataFrame:
    """Assign each event id to its alias group: the ids linked to it, directly or transitively, by alias lists."""
    events = raw_events.where("id IS NOT NULL")
    edges = events.select(
        F.col("id").alias("a"), F.explode(distinct_list_items("ids")).alias("b")
    ).where("a != b")
    components = connected_components(materialize(edges.distinct()))
    nodes = materialize(
        events.select("id")
        .distinct()
        .join(components, F.expr("id = node"), "full")
        .drop("node")
    )
    linked_nodes = nodes.where("component IS NOT NULL")
    groups = linked_nodes.groupBy("component").agg(
        F.min("id").alias("group_id"),
        F.count("id").alias("group_events"),
        F.count("*").alias("group_names"),
    )
    singletons = nodes.where("component IS NULL").selectExpr(
        "id", "id AS group_id", "1L AS group_events", "1L AS group_names"
    )
    return (
        lookup_join(linked_nodes.where("id IS NOT NULL"), groups, ["component"])
        .drop("component")
        .unionByName(singletons)
    )
