"""Tests that compare the generic operators with simple reference implementations."""

from __future__ import annotations

import statistics
from collections import defaultdict
from dataclasses import replace
from math import ceil
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    fail_first_task_attempts,
    quake,
    sorted_tuples,
)
from tremorlake.operators import bloom, checks, ordered, quantiles
from tremorlake.operators.graph import connected_components, find_tree_roots
from tremorlake.operators.joins import lookup_join, flag_existing_keys, filter_new_rows
from tremorlake.operators.latest import latest_rows
from tremorlake.operators.proximity import Grid, ProximityJoin, ProximityBounds
from tremorlake.operators.skew import TASK_ROWS_SETTING, estimate_group_sizes
from tremorlake.seismology.catalog import select_located_events
from tremorlake.session import create_small_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def keys(spark, *values):
    return create_small_df(spark, [(value,) for value in values], "key string")


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two hot keys (one null), many small groups, and long runs of null values."""
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", None, f"g{rng.randrange(60)}"]),
            pos,
            rng.randrange(9) if pos % 150 < 40 else None,
        )
        for pos in rng.sample(range(600), 600)
    ]
    return create_small_df(spark, rows, "key string, at int, value int")


def test_latest_rows_ranks_nulls_lowest(spark):
    rows = [("a", None, 9), ("a", 1, None), ("a", 1, 0), (None, None, None)]
    df = create_small_df(spark, rows, "k string, t int, u int")
    assert sorted_tuples(latest_rows(df.union(df), ["k"], ["t", "u"])) == [
        (None, None, None),
        ("a", 1, 0),
    ]


def test_lookups_are_null_safe_and_distinguish_empty_strings(spark, any_size):
    df = keys(spark, "a", "", None, None)
    lookup_df = keys(spark, "a", None)
    joined_df = lookup_join(df, lookup_df.withColumn("n", F.lit(1)), ["key"])
    assert sorted_tuples(joined_df) == [(None, 1), (None, 1), ("", None), ("a", 1)]
    flagged_df = flag_existing_keys(df, lookup_df.union(lookup_df), ["key"], "known")
    assert sorted_tuples(flagged_df) == [
        (None, True),
        (None, True),
        ("", False),
        ("a", True),
    ]


@pytest.mark.parametrize("stored", [(), ("a", "a"), ("a", None)])
def test_strict_filter_new_rows_matches_sql_not_in(spark, stored):
    df = keys(spark, "a", "b", "b", None)
    target_df = keys(spark, *stored)
    sql_df = spark.sql(
        "SELECT * FROM {batch} WHERE key NOT IN (SELECT key FROM {table})",
        batch=df,
        table=target_df,
    )
    assert sorted_tuples(
        filter_new_rows(df, target_df, "key", strict=True)
    ) == sorted_tuples(sql_df)


def test_filter_new_rows_ignores_null_keys_on_both_sides(spark):
    assert sorted_tuples(
        filter_new_rows(keys(spark, "a", "b", "b", None), keys(spark, "a", None), "key")
    ) == [("b",), ("b",)]


def test_hot_keys_are_detected_by_sampling(spark):
    sizes = estimate_group_sizes(
        spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) AS key"),
        ["key"],
        10_000,
    )
    assert list(sizes.hot.values()) == [pytest.approx(100_000, rel=0.1)]
    assert sizes.crowding == pytest.approx(100_000 / 3, rel=0.15)


def test_key_can_be_hot_by_pair_count_but_not_by_row_count(spark):
    df = spark.range(300_000).selectExpr("if(id % 100 = 0, -1, id) AS key")
    assert [
        len(estimate_group_sizes(df, ["key"], 1000, metric).hot)
        for metric in ("rows", "pairs")
    ] == [0, 1]


def test_ordered_scans_match_window_functions(skewed, any_size):
    scanned = ordered.ordered_groups(skewed, ["key"], [F.desc("at")]).scan(
        number=ordered.row_number(),
        so_far=ordered.running_sum("at"),
        total=ordered.group_sum("value"),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        last=ordered.previous_non_null("value"),
    )
    window = Window.partitionBy("key").orderBy(F.desc("at"))
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum("at").over(window),
        F.sum("value").over(Window.partitionBy("key")),
        F.lag("value").over(window),
        F.lead("value").over(window),
        F.last("value", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert sorted_tuples(scanned.rows()) == sorted_tuples(expected_df)
    rescanned = scanned.where("value = 3").scan(next_at=ordered.lead("at"))
    assert sorted_tuples(rescanned.rows()) == sorted_tuples(
        expected_df.where("value = 3").select("*", F.lead("at").over(window))
    )


def test_row_number_spreads_duplicates_across_tasks_and_tolerates_retries(spark):
    duplicates_df = fail_first_task_attempts(
        spark.range(40_000, numPartitions=16).selectExpr("'hot' AS key", "1 AS at")
    )
    with configured(spark, {TASK_ROWS_SETTING: 1000, **NO_COALESCE_CONF}):
        numbered_df = (
            ordered.ordered_groups(duplicates_df, ["key"], ["at"])
            .scan(number=ordered.row_number())
            .rows()
        )
        assert sorted_tuples(numbered_df, "number") == [(i,) for i in range(1, 40_001)]
        assert largest_task_share(numbered_df.where("number > 0")) < 0.4


@pytest.mark.parametrize("repetitive", [True, False])
def test_quantiles_are_exact(skewed, as_if_huge, repetitive):
    groups = defaultdict(list)
    for key, value in sorted_tuples(skewed.dropna(subset="value"), "key", "value"):
        groups[key].append(value)
    ranks_df = quantiles.value_ranks(skewed, ["key"], "value", repetitive=repetitive)
    assert_same_rows(
        ranks_df.groupBy("key").agg(
            quantiles.median("value"), quantiles.nearest_rank("value", 95)
        ),
        [
            (key, statistics.median(values), values[ceil(len(values) * 19 / 20) - 1])
            for key, values in groups.items()
        ],
    )


def test_connected_components_of_chain_star_and_random_graphs(spark, any_size):
    rng = Random(2)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, 1000 + node) for node in range(200)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)
    ] * 2 + [(5000, 5000)]
    components = defaultdict(set)
    for node, component in connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).collect():
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, brute_force.components(edges))
    )


def test_finds_roots_of_deep_and_wide_trees(spark, any_size):
    deep_tree = [(node, node - 1, 0, node) for node in range(1, 300)]
    wide_tree = [(node, 1000, 1000, 1) for node in range(1001, 1100)]
    edges_df = create_small_df(
        spark, [row[:2] for row in deep_tree + wide_tree], "node int, parent int"
    )
    assert sorted_tuples(find_tree_roots(edges_df)) == deep_tree + wide_tree


def test_proximity_join_returns_each_nearby_pair_once_across_the_globe(spark, any_size):
    rng = Random(3)
    bounds = ProximityBounds(km=50, earliest_ms=-100, latest_ms=300)
    areas = [
        ((89.5, 90), (-180, 180)),
        ((0, 1), (179.5, 180)),
        ((0, 1), (-180, -179.5)),
        ((-0.5, 0.5), (-0.5, 0.5)),
    ]
    rows = [
        quake(
            str(i),
            latitude=rng.uniform(*lat_range),
            longitude=rng.uniform(*lon_range),
            time=i % 11 * 100 - 500,
        )
        for i, (lat_range, lon_range) in enumerate(areas * 70)
    ]
    events_df = select_located_events(make_df(spark, rows))
    candidate_pairs = [
        (a, b) for a in rows for b in rows if -100 <= a["time"] - b["time"] <= 300
    ]
    expected = [
        (a["id"], b["id"])
        for a, b in candidate_pairs
        if brute_force.haversine_km(a, b) <= bounds.km
    ]
    default_plan = ProximityJoin.over(events_df, bounds)
    for plan in (default_plan, replace(default_plan, grid=Grid(bounds.chord, 100))):
        assert sorted_tuples(
            plan.join(events_df, events_df), "id", "centre_id"
        ) == sorted(expected)


def test_grid_uses_smaller_cells_for_dense_events(spark):
    def build_grid(step_ms: int) -> Grid:
        columns = (
            "id",
            f"id * {step_ms} AS time",
            "id % 97 / 20 AS latitude",
            "id % 101 / 20 AS longitude",
        )
        return ProximityJoin.over(
            select_located_events(spark.range(50_000).selectExpr(*columns)),
            ProximityBounds(30, 1, 10_000),
        ).grid

    assert build_grid(step_ms=1).edge < build_grid(step_ms=1000).edge


@pytest.mark.parametrize("crowd", [10, 20_000])
def test_join_sides_excludes_pairs_within_same_network(spark, crowd):
    columns = (
        "id",
        "id % 5 AS time",
        "1D AS latitude",
        "1D AS longitude",
        "if(id < 2, id * 2, 1) AS net",
    )
    df = select_located_events(spark.range(crowd).selectExpr(*columns), "net")
    pairs_df = ProximityJoin.over(df, ProximityBounds(50, -9, 9)).join_sides(
        df, df, ["net"], "centre_net < net"
    )
    expected = [
        (left_id, right_id)
        for left_id in (0, 1)
        for right_id in range(left_id + 1, crowd)
    ]
    assert (
        sorted_tuples(
            pairs_df.selectExpr("least(id, centre_id)", "greatest(id, centre_id)")
        )
        == expected
    )


def test_proximity_join_spreads_hot_cell_across_tasks(spark, as_if_huge):
    df = select_located_events(
        spark.range(8000).selectExpr(
            "id", "id AS time", "1D AS latitude", "1D AS longitude"
        )
    )
    with configured(spark, NO_COALESCE_CONF):
        joined_df = ProximityJoin.over(df, ProximityBounds(50, 0, 100_000)).join(
            df, df.where("time < 3")
        )
        assert joined_df.count() == 3 * 8000 - 3
        assert largest_task_share(joined_df) < 0.4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(40_000).selectExpr("id", "'k' || id AS key")
    num_blocks = bloom.required_blocks(20_000)
    base_filter = bloom.build_bloom_filter(df.where("id < 10000"), "key", num_blocks)
    full_filter = bloom.build_bloom_filter(
        df.where("id BETWEEN 10000 AND 19999"), "key", num_blocks, onto=base_filter
    )
    positives_df = bloom.might_contain(
        df, "key", full_filter, num_blocks, "maybe"
    ).where("maybe")
    true_positives, false_positives = positives_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000
    assert false_positives < 0.005 * 20_000


def test_each_check_type_counts_its_failures(spark):
    rows = [
        ("a", 0),
        ("a", 1),
        ("a", 9),
        ("b", 9),
        ("b", -1),
        ("c", None),
        (None, None),
        (None, 1),
    ]
    tables = {
        "child": create_small_df(spark, rows, "key string, n int"),
        "parent": keys(spark, "b", "b", "z", None),
    }
    suite = [
        *checks.not_null("key"),
        checks.unique("key"),
        checks.accepted_values("key", ["c", "it's"]),
        checks.accepted_range("n", 0, 1),
        checks.relationship("key", "parent"),
        checks.Check("n", "below_ten", "n >= 10"),
    ]
    assert sorted_tuples(
        checks.run_checks(tables, {"child": suite}), "check_name", "failures", "passed"
    ) == [
        ("accepted_range", 3, False),
        ("accepted_values", 2, False),
        ("below_ten", 0, True),
        ("not_null", 2, False),
        ("relationships", 4, False),
        ("unique", 2, False),
    ]
