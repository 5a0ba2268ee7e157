"""Compute connected components and tree roots in a logarithmic number of passes.

Each pass is materialized to shared storage, which truncates lineage and tolerates executor loss.
The same algorithm is used regardless of input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.joins import lookup_join
from tremorlake.scratch import materialize, materialize_counted

JUMPS_PER_PASS = 4


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for each node in the undirected, non-null (a, b) edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the
    lowest hash among itself and its neighbours, which shrinks any graph by a constant factor. Adjacency
    lists are never built, so a high-degree node's cost is linear in its edges. Each component is labelled
    with an arbitrary member node.
    """
    return _contract(edges_df, 0)


def _contract(edges_df: DataFrame, depth: int) -> DataFrame:
    priorities = [
        f"struct(xxhash64({depth}, {endpoint}) AS hash, {endpoint} AS name)"
        for endpoint in ("a", "b")
    ]
    endpoints_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(priorities)}) AS lot"
    )
    leaders_df = materialize(
        endpoints_df.groupBy("node").agg(F.expr("min(lot).name AS component"))
    )
    for endpoint in ("a", "b"):
        edges_df = lookup_join(
            edges_df, leaders_df.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    contracted_edges_df, edge_count = materialize_counted(
        edges_df.where("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
    if edge_count == 0:
        return leaders_df
    merged_df = _contract(contracted_edges_df, depth + 1).toDF("component", "merged")
    return lookup_join(leaders_df, merged_df, ["component"]).selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def find_tree_roots(edges_df: DataFrame) -> DataFrame:
    """Return (node, parent, root, steps) for materialized (node, parent) edges, which must form a forest.

    Uses pointer jumping: each pass multiplies the distance an ancestor pointer spans by `JUMPS_PER_PASS + 1`.
    """
    is_unresolved = ~F.col("settled")
    paths_df = edges_df.selectExpr(
        "node", "parent", "parent AS ancestor", "1L AS steps", "false AS settled"
    )
    while True:
        ancestors_df = paths_df.selectExpr(
            "node AS ancestor", "struct(ancestor, steps, settled) AS next"
        )
        active_df = paths_df.where(is_unresolved)
        for _ in range(JUMPS_PER_PASS):
            active_df = lookup_join(active_df, ancestors_df, ["ancestor"]).selectExpr(
                "node",
                "parent",
                "coalesce(next.ancestor, ancestor) AS ancestor",
                "steps + coalesce(next.steps, 0) AS steps",
                "coalesce(next.settled, true) AS settled",
            )
        paths_df, unresolved_count = materialize_counted(
            active_df.unionByName(paths_df.where("settled")), is_unresolved
        )
        if unresolved_count == 0:
            return paths_df.selectExpr("node", "parent", "ancestor AS root", "steps")
