"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    T0,
    measure_shuffle_bytes,
    configured,
    data_file_mtimes,
    make_df,
    explain_plan,
    quake,
    count_scanned_rows,
    sorted_tuples,
)
from tremorlake.functions.times import DAY_MS
from tremorlake.models.fact import fact_seismic_event
from tremorlake.models.marts import FACT
from tremorlake.models.presentation import publish_views, store_mart
from tremorlake.models.staging import stage
from tremorlake.operators import latest
from tremorlake.operators.checks import run_checks, unique
from tremorlake.operators.joins import (
    lookup_join,
    filter_new_rows,
    push_down_batch_keys,
)
from tremorlake.quality.raw import clean_events
from tremorlake.queries import discover_queries
from tremorlake.sources.inputs import read_inputs

QUERIES = discover_queries()


def plan_operators(df) -> list[str]:
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def test_report_prunes_columns_and_pushes_down_filters(spark, odd_dir):
    plan = explain_plan(QUERIES["approx_depth_quantiles"](spark, odd_dir))
    assert (
        "ReadSchema: struct<id:string,mag:double,time:bigint,updated:bigint,depth:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(id)]" in plan


def test_events_are_deduplicated_per_partition_before_shuffle(spark, odd_dir):
    operators = plan_operators(QUERIES["star_alert_impact"](spark, odd_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_deduplication_avoids_shuffling_full_rows_of_unrevised_events(spark):
    ids_df = spark.range(2_020).selectExpr("string(id % 2000) AS id", "id AS updated")
    # Synthetic 1,280-character URL that resists compression.
    url_expr = "array_join(transform(sequence(1, 40), part -> md5(concat(updated, '/', part))), '') AS url"
    raw_df = ids_df.selectExpr("*", url_expr).join(
        make_df(spark, [quake("a")]).drop("id", "updated", "url")
    )
    for df in (
        clean_events(raw_df),
        fact_seismic_event(stage(raw_df, "seismic_event"), keep=["updated"]),
    ):
        assert measure_shuffle_bytes(df) < 2_000 * 1_280 / 10
        assert sorted_tuples(df, "updated") == [(i,) for i in range(20, 2_020)]


@pytest.mark.parametrize("blocks", [1, 1 << 16])
def test_duplicate_key_filter_does_not_change_latest_rows(spark, monkeypatch, blocks):
    monkeypatch.setattr(latest, "_FILTER_BLOCKS", blocks)
    df = spark.range(1_000).selectExpr(
        "nullif(string(id % 800), '7') AS key", "nullif(id, 900) AS version"
    )
    expected = sorted_tuples(latest.latest_rows(df, ["key"], ["version"]))
    assert (
        sorted_tuples(latest.latest_rows_mostly_unique(df, "key", ["version"]))
        == expected
    )


def test_checks_shuffle_hash_keys_compactly_without_collisions(spark):
    keys_df = spark.range(20_000).selectExpr("md5(string(id)) AS key")
    assert (
        measure_shuffle_bytes(run_checks({"keys": keys_df}, {"keys": [unique("key")]}))
        < 20_000 * 32
    )
    # The first key is the hex encoding of the second. The rest differ from the first by case or a trailing newline.
    key_exprs = "repeat('6a', 16), repeat('j', 16), repeat('6A', 16), repeat('6a', 16) || char(10)"
    similar_df = spark.range(1).selectExpr(f"explode(array({key_exprs})) AS key")
    results_df = run_checks(
        {"a": similar_df, "b": similar_df.union(similar_df)},
        dict.fromkeys("ab", [unique("key")]),
    )
    assert sorted_tuples(results_df, "model", "failures") == [("a", 0), ("b", 4)]


def test_stored_hash_keys_compress_to_about_half_their_hex_length(spark, warehouse):
    table = warehouse.table("staging", "keys")
    table.replace(
        spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS key")
    )
    assert (
        sum(path.stat().st_size for path in data_file_mtimes(table.location.path))
        < 20_000 * 20
    )


def test_feed_is_parsed_once_and_never_shuffled(spark, odd_dir):
    plan = explain_plan(QUERIES["feed_flatten"](spark, odd_dir).where("mag >= 5"))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_checks_scan_each_table_once_without_joins(spark, odd_dir):
    operators = plan_operators(QUERIES["checks_staging"](spark, odd_dir))
    assert (operators.count("Scan"), operators.count("Exchange")) == (4, 2)
    assert not any("Join" in operator for operator in operators)


def test_small_batch_prefilters_main_table_with_broadcast_semi_join(spark, odd_dir):
    batch_df, raw_df = read_inputs(spark, odd_dir, "quake_landing", "quake_raw")
    assert re.search(
        r"BroadcastHashJoin LeftSemi.*\n.*Scan parquet",
        explain_plan(filter_new_rows(batch_df, raw_df, "id")),
    )


def test_date_filter_skips_files_in_main_table_and_fact_view(spark, warehouse):
    raw_df = make_df(
        spark, [quake(f"e{i}", time=T0 + i % 8 * DAY_MS) for i in range(4_000)]
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        main_df = warehouse.main.append(raw_df).rows
        fact_df = store_mart(
            warehouse, FACT, fact_seismic_event(stage(main_df, "seismic_event"))
        )
    (view_df,) = publish_views(warehouse, {FACT: fact_df}).values()
    for day_df in (
        view_df.where("date_key = DATE '2026-06-01'"),
        main_df.where(f"time < {T0 + DAY_MS}"),
    ):
        assert re.search(
            r"PushedFilters: .*(EqualTo\(date_key|LessThan\(time)", explain_plan(day_df)
        )
        assert day_df.count() == 500 <= count_scanned_rows(day_df) <= 1_500


def test_batch_key_pushdown_avoids_full_table_scan(spark, warehouse):
    ids_df = spark.range(200_000).selectExpr("string(id) AS id")
    main_df = warehouse.main.append(
        make_df(spark, [quake("a")]).drop("id").join(ids_df)
    ).rows
    batch_df = make_df(spark, [quake("77"), quake("new")])
    pruned_df = push_down_batch_keys(main_df, batch_df, "id")
    assert sorted_tuples(filter_new_rows(batch_df, pruned_df, "id"), "id") == [("new",)]
    assert 0 < count_scanned_rows(pruned_df) <= 50_000


def test_proximity_join_does_not_broadcast_replicated_rows(spark, odd_dir):
    assert "BroadcastExchange" not in plan_operators(
        QUERIES["duplicate_report_pairs"](spark, odd_dir)
    )


def test_shuffled_lookup_join_splits_skewed_partition(spark, as_if_huge):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, -1) AS key", "id"
    )
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with configured(spark, skew_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 300_000
        assert "skew=true" in explain_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "checks_marts",
        "country_spelling_match",
        "duplicate_report_pairs",
        "previous_event_at_place",
    ],
)
def test_matching_queries_avoid_cross_joins_and_python_udfs(spark, odd_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas",
        explain_plan(QUERIES[name](spark, odd_dir)),
    )
