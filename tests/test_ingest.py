"""Tests for table state after ingestion, including reruns and interrupted loads."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    T0,
    feature,
    data_file_mtimes,
    make_df,
    quake,
    response,
    sorted_tuples,
)
from tremorlake.functions.times import DAY_MS
from tremorlake.ingest.backfill import replay_daily
from tremorlake.ingest.date_folders import DatePartitionedTable
from tremorlake.ingest.load import FetchError, ingest, insert_new, load_batch
from tremorlake.ingest.recovery import simulate_restarts
from tremorlake.ingest.revisions import merge_revisions, read_merged_events
from tremorlake.ingest.screening import KnownIdBloomFilter
from tremorlake.ingest.widths import BatchRejectedError
from tremorlake.sources.inputs import read_inputs
from tremorlake.sources.schemas import EVENT_SCHEMA, LOAD_TIME_COLUMN, RAW_SCHEMA
from tremorlake.sources.service import EventService
from tremorlake.sources.warehouse import Warehouse

AFTER_T0 = datetime(2026, 6, 1, 0, 0, 1)


def feed(spark, *responses):
    return make_df(spark, responses, "feed_responses")


def ids(table) -> list[str]:
    return [event_id for (event_id,) in sorted_tuples(table.read(), "id")]


def audit_trail(warehouse) -> list[tuple]:
    return sorted_tuples(
        warehouse.audit.read(),
        "load_id",
        "status",
        "new_rows_ingested",
        "last_updated_time",
    )


def test_initial_load_ingests_events_and_rerun_adds_none(spark, warehouse):
    features = [
        feature("a"),
        feature("a"),
        feature(None),
        feature("b", mag=4.9),
        feature("c", 5),
        feature("d", None),
    ]
    responses_df = feed(
        spark, response(1, *features), response(2, feature("b"), http_status=503)
    )
    assert ingest(warehouse, responses_df).message == "SUCCESS: 2 rows ingested."
    assert (
        ingest(warehouse, responses_df).message == "SUCCESS: No new records to ingest."
    )
    assert ids(warehouse.landing) == [None, "a", "a"]
    assert ids(warehouse.main) == ["a", "a"]
    assert warehouse.main.read().where(F.col(LOAD_TIME_COLUMN).isNull()).isEmpty()
    assert audit_trail(warehouse) == [
        (1, "SUCCESS", 2, AFTER_T0),
        (2, "SUCCESS", 0, AFTER_T0),
    ]
    assert sorted_tuples(
        warehouse.rejected_responses.read(), "response_id", "verdict"
    ) == [(2, "http_error")]


@pytest.mark.parametrize(("step_ms", "late_ones"), [(1000, []), (0, [("late", 5.5)])])
def test_ingest_keeps_first_version_and_needs_overlap_for_late_events(
    spark, warehouse, step_ms, late_ones
):
    ingest(warehouse, feed(spark, response(1, feature("a"))), step_ms=step_ms)
    next_response = response(
        2,
        feature("a", T0 + 5000, mag=7),
        feature("late", T0 + 999),
        feature("b", T0 + 1000),
    )
    ingest(warehouse, feed(spark, next_response), step_ms=step_ms)
    assert sorted_tuples(warehouse.main.read(), "id", "mag") == [
        ("a", 5.5),
        ("b", 5.5),
        *late_ones,
    ]


def test_failed_load_logs_and_raises_without_advancing_watermark(spark, warehouse):
    responses_df = feed(spark, response(1, feature("a")))
    with pytest.raises(Exception, match="isn't readable"):
        ingest(
            warehouse,
            responses_df.withColumn(
                "body", F.raise_error("The feed isn't readable").cast("string")
            ),
        )
    ingest(warehouse, responses_df)
    assert audit_trail(warehouse) == [
        (1, "FAILURE", 0, None),
        (2, "SUCCESS", 1, AFTER_T0),
    ]
    assert (
        "isn't readable"
        in warehouse.audit.read().where("load_id = 1").first().error_message
    )


def test_service_ingest_recovers_from_outage_and_resumes_from_watermark(warehouse):
    def make_service(responses: dict) -> EventService:
        def fake_get(url: str) -> tuple[int | None, str]:
            return next(
                (
                    resp
                    for start, resp in responses.items()
                    if f"starttime={start}" in url
                ),
                (204, ""),
            )

        return EventService(
            "https://quakes.example/query", slice_ms=100 * DAY_MS, get=fake_get
        )

    first_slice = {
        "2026-01-01T00:00:00": (
            200,
            response(0, feature("a", T0 - 99 * DAY_MS))["body"],
        )
    }
    with pytest.raises(FetchError):
        ingest(
            warehouse, make_service(first_slice | {"2026-04-11": (None, "timed out")})
        )
    ingest(
        warehouse,
        make_service(
            first_slice | {"2026-04-11": (200, response(0, feature("b"))["body"])}
        ),
    )
    ingest(
        warehouse,
        make_service(
            {"2026-06-01T00:00:01": (200, response(0, feature("c", T0 + 1000))["body"])}
        ),
    )
    assert ids(warehouse.main) == ["a", "b", "c"]
    assert [entry[1:3] for entry in audit_trail(warehouse)] == [
        ("FAILURE", 0),
        ("SUCCESS", 2),
        ("SUCCESS", 1),
    ]


def test_insert_new_is_idempotent_and_leaves_files_unchanged(spark, warehouse):
    batch_df = make_df(spark, [quake("a"), quake("b")])
    assert insert_new(warehouse.main, batch_df).count == 2
    mtimes = data_file_mtimes(warehouse.root)
    assert insert_new(warehouse.main, batch_df).count == 0
    assert data_file_mtimes(warehouse.root) == mtimes


def test_restarted_load_matches_uninterrupted_load(spark, odd_dir):
    raw_df, batch_df = read_inputs(spark, odd_dir, "quake_raw", "quake_landing")
    restarted = Warehouse.scratch(spark, main=raw_df)
    uninterrupted = Warehouse.scratch(spark, main=raw_df)
    simulate_restarts(restarted, batch_df)
    load_batch(uninterrupted, batch_df)
    assert sorted_tuples(restarted.main.read()) == sorted_tuples(
        uninterrupted.main.read()
    )
    assert sorted_tuples(restarted.audit.read(), "load_id", "error_message") == [
        (1, "Stopped after writing the landing table."),
        (2, "Stopped after writing the main table."),
        (3, None),
    ]


def test_backfill_matches_daily_loads(spark, warehouse):
    daily_responses = [
        response(1, day=1),
        response(2, feature("a"), feature("a"), feature(None, T0 + 1000), day=2),
        response(
            3,
            feature("late", T0 + 1999),
            feature("a", T0 + 9000),
            feature("b", T0 + 2000),
            day=3,
        ),
        response(4, feature("later", T0 + 9999), day=5),
    ]
    daily = Warehouse.scratch(spark)
    for daily_response in daily_responses:
        ingest(daily, feed(spark, daily_response))
    replay_daily(warehouse, feed(spark, *daily_responses))
    assert audit_trail(warehouse) == audit_trail(daily)
    assert sorted_tuples(warehouse.main.read(), *EVENT_SCHEMA) == sorted_tuples(
        daily.main.read(), *EVENT_SCHEMA
    )
    assert sorted_tuples(warehouse.landing.read(), *EVENT_SCHEMA) == sorted_tuples(
        daily.landing.read(), *EVENT_SCHEMA
    )
    with pytest.raises(ValueError, match="has logged loads"):
        replay_daily(warehouse, feed(spark, *daily_responses))


def test_backfill_fails_entire_day_on_unusable_response(spark, warehouse):
    (entry,) = replay_daily(
        warehouse, feed(spark, response(1, feature("a")), response(2, http_status=None))
    ).collect()
    assert (entry.status, entry.error_message) == (
        "FAILURE",
        "Unusable responses: 1, starting with response 2.",
    )
    assert ids(warehouse.main) == []


def test_merge_is_idempotent(spark, odd_dir):
    raw_df, batch_df = read_inputs(spark, odd_dir, "quake_raw", "quake_landing")
    warehouse = Warehouse.scratch(spark, main=raw_df)
    merged = sorted_tuples(merge_revisions(warehouse, batch_df), *RAW_SCHEMA)
    mtimes = data_file_mtimes(warehouse.root)
    assert sorted_tuples(
        merge_revisions(warehouse, batch_df).select("action").distinct()
    ) == [("kept",)]
    assert (
        sorted_tuples(read_merged_events(warehouse)),
        data_file_mtimes(warehouse.root),
    ) == (merged, mtimes)


def test_merge_appends_upserts_and_compacts_once_table_doubles(spark):
    warehouse = Warehouse.scratch(
        spark, main=make_df(spark, [quake(f"e{i}") for i in range(3_000)])
    )
    table = warehouse.merged_main
    merge_revisions(warehouse, make_df(spark, []))
    mtimes = data_file_mtimes(table.location.path)
    merge_revisions(
        warehouse, make_df(spark, [quake("e1", updated=T0 + 2000, mag=6.0)])
    )
    assert mtimes.items() < data_file_mtimes(table.location.path).items()
    assert table.read().count() == 3_001
    merge_revisions(
        warehouse,
        make_df(spark, [quake(f"e{i}", updated=T0 + 1500) for i in range(9_000)]),
    )
    assert table.read().count() == read_merged_events(warehouse).count() == 9_000
    assert sorted_tuples(read_merged_events(warehouse).where("mag = 6"), "id") == [
        ("e1",)
    ]


def test_rerun_completes_load_interrupted_between_partitions(
    spark, tmp_path, monkeypatch
):
    table = DatePartitionedTable(spark, str(tmp_path / "main"))
    original_append = DatePartitionedTable.append
    batch_df = make_df(spark, [quake("a"), quake("a"), quake("a", time=T0 + DAY_MS)])

    def append_first_partition_then_fail(self, df):
        original_append(self, df.where(F.col("time") == T0))
        raise OSError("Stopped on purpose.")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(DatePartitionedTable, "append", append_first_partition_then_fail)
        table.load(batch_df)
    for _ in range(2):
        table.load(batch_df)
        assert sorted_tuples(table.read(), *RAW_SCHEMA) == sorted_tuples(batch_df)


def test_ingest_can_reject_or_quarantine_overlong_strings(spark, warehouse):
    responses_df = feed(
        spark,
        response(
            1, feature("a", T0 + 5000, alert="far too long an alert"), feature("b")
        ),
    )
    with pytest.raises(BatchRejectedError, match="1 of 2 rows") as excinfo:
        ingest(warehouse, responses_df, long_texts="refuse")
    assert (
        ids(warehouse.main),
        sorted_tuples(warehouse.audit.read(), "error_message"),
    ) == ([], [(str(excinfo.value),)])
    for _ in range(2):
        ingest(warehouse, responses_df, long_texts="set_aside")
    assert ids(warehouse.main) == ids(warehouse.landing) == ["b"]
    assert sorted_tuples(warehouse.overlong_rows.read(), "id", "alert") == [
        ("a", "far too long an alert")
    ]
    assert ingest(warehouse, responses_df).added.count == 1


def test_load_writes_only_to_partitions_with_new_events(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "main"))
    table.load(make_df(spark, [quake("a"), quake("b", time=T0 + DAY_MS)]))
    before = data_file_mtimes(tmp_path)
    batch_df = make_df(
        spark, [quake("a", time=T0 + DAY_MS), quake("c"), quake("d", time=None)]
    )
    table.load(batch_df)
    after = data_file_mtimes(tmp_path)
    assert before.items() <= after.items()
    written_partitions = {
        path.parent.name.removeprefix("event_date=")
        for path in after.keys() - before.keys()
    }
    assert written_partitions == {"2026-06-01", "__HIVE_DEFAULT_PARTITION__"}
    assert table.load(batch_df).where("touched").isEmpty()
    assert data_file_mtimes(tmp_path) == after


def test_id_bloom_filter_persists_across_batches(spark, warehouse):
    table = warehouse.table("admin", "known_ids")
    KnownIdBloomFilter(table).rebuild(make_df(spark, [quake("a"), quake(None)]))
    KnownIdBloomFilter(table).add(make_df(spark, [quake("b")]))
    screened_df = KnownIdBloomFilter(table).screen(
        make_df(spark, map(quake, ["a", "b", "b", "c", None]))
    )
    assert sorted_tuples(screened_df) == [
        ("a", 1, True),
        ("b", 2, True),
        ("c", 1, False),
    ]
