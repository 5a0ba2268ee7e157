"""Check that streaming jobs match their batch results regardless of arrival order and restarts."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    T0,
    assert_matches_sql,
    configured,
    connect_duckdb,
    feature,
    make_df,
    quake,
    read_rows,
    response,
    sorted_tuples,
    write_table,
)
from tremorlake.definitions import load_sql_definitions
from tremorlake.functions.times import HOUR_MS
from tremorlake.ingest.audit import LoadRun
from tremorlake.ingest.load import insert_new
from tremorlake.models.marts import derive_marts
from tremorlake.models.presentation import read_mart, store_marts
from tremorlake.models.staging import stage_all
from tremorlake.places.gazetteer import gazetteer
from tremorlake.sources.inputs import read_inputs, stream_input
from tremorlake.sources.schemas import LOAD_TIME_COLUMN
from tremorlake.sources.tables import BATCH_BYTES_SETTING, Table
from tremorlake.sources.upserts import IS_UPDATE_COLUMN
from tremorlake.sources.warehouse import Warehouse
from tremorlake.streaming import events, neighbours, queries
from tremorlake.streaming.feed import ingest_feed
from tremorlake.streaming.jobs import Batch, ChangelogTable
from tremorlake.streaming.marts import build_marts_refresh_job

NUM_BATCHES = 3
JOBS = {
    "stream_replay_dedup": events.drop_replays,
    "stream_fact_upsert": events.upsert_fact,
    "stream_band_windows": events.band_windows,
    "stream_quality_monitor": events.quality_monitor,
    "stream_swarm_sessions": neighbours.swarms,
    "stream_aftershock_pairs": neighbours.aftershock_pairs,
}


class FileStreamSource:
    """A streaming file source for one table that adds a Parquet file on each `deliver` call."""

    def __init__(self, spark, folder: Path, table: str = "quake_raw"):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.files = 0

    def deliver(self, rows: list[dict]):
        self.files += 1
        write_table(
            self.folder / f"{self.table}.parquet" / f"{self.files}.parquet",
            self.table,
            rows,
        )
        return stream_input(self.spark, str(self.folder), self.table)


def run_with_restarts(job_factory, source: FileStreamSource, rows: list[dict]):
    """Restart the job for each batch, injecting a failure after the second batch's first write."""
    original_append = Table.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("Stopped on purpose.")

    for i in range(NUM_BATCHES):
        stream_df = source.deliver(
            rows[i * len(rows) // NUM_BATCHES : (i + 1) * len(rows) // NUM_BATCHES]
        )
        if i == 1:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="on purpose"
            ):
                patch.setattr(Table, "append", append_then_fail)
                job_factory(stream_df).run()
        result_df = job_factory(stream_df).run()
    return result_df


def shuffled(rows: list[dict]) -> list[dict]:
    return Random(5).sample(rows, len(rows))


def assert_matches_sql_definition(result_df, data_dir: str, name: str) -> None:
    connection = connect_duckdb(data_dir)
    sql = load_sql_definitions()[name]
    assert_matches_sql(result_df.select(connection.sql(sql).columns), connection, sql)


def test_incremental_mart_refresh_matches_full_rebuild(spark, odd_dir):
    raw_df, mag_types_df, countries_df = read_inputs(
        spark, odd_dir, "quake_raw", "magnitude_types", "countries"
    )
    warehouse = Warehouse.scratch(spark, main=raw_df)
    describer = gazetteer(countries_df)

    def rebuild_marts() -> dict:
        return derive_marts(
            spark,
            {**stage_all(warehouse.main.read()), "magnitude_types": mag_types_df},
            describer,
        )

    store_marts(warehouse, rebuild_marts())
    source = SimpleNamespace(
        deliver=lambda rows: insert_new(warehouse.main, make_df(spark, rows))
    )
    run_with_restarts(
        lambda _: build_marts_refresh_job(warehouse, mag_types_df, describer),
        source,
        read_rows(odd_dir, "quake_landing"),
    )
    for name, expected_df in rebuild_marts().items():
        columns = expected_df.drop(LOAD_TIME_COLUMN, IS_UPDATE_COLUMN).columns
        assert sorted_tuples(read_mart(warehouse, name), *columns) == sorted_tuples(
            expected_df, *columns
        ), name


def test_query_resumes_from_given_output_dir(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    output_dir = tmp_path / "out"
    for event_ids in ("a", "ab"):
        source.deliver([quake(event_id) for event_id in event_ids])
        result_df = queries.stream_replay_dedup(spark, str(tmp_path), str(output_dir))
    assert sorted_tuples(result_df, "id") == [("a",), ("b",)]
    assert len(Table(spark, str(output_dir)).location.names()) == 2


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    for event_id in "aab":
        source.deliver([quake(event_id)])
    with configured(spark, {BATCH_BYTES_SETTING: 1}):
        job = events.drop_replays(
            stream_input(spark, str(tmp_path), "quake_raw"), str(tmp_path / "out")
        )
    query = job.start()
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert sorted_tuples(job.result(), "id") == [("a",), ("b",)]


def test_response_backlog_is_loaded_by_range_in_fetch_order(
    spark, tmp_path, monkeypatch, caplog
):
    source = FileStreamSource(spark, tmp_path, "feed_responses")
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    responses = [
        response(day, feature("a"), feature(f"e{day}"), day=day) for day in (2, 3, 4)
    ]
    for record in reversed(responses):
        source.deliver([record])
    original_succeed = LoadRun.succeed

    def fail_on_second_range(run: LoadRun, *args):
        return 1 / 0 if run.load_id == 2 else original_succeed(run, *args)

    with configured(spark, {BATCH_BYTES_SETTING: len(responses[0]["body"])}):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(LoadRun, "succeed", fail_on_second_range)
            queries.stream_feed_ingest(spark, str(tmp_path), warehouse.root)
        main_df = queries.stream_feed_ingest(spark, str(tmp_path), warehouse.root)
    assert sorted_tuples(main_df, "id", "response_id") == [
        ("a", 2),
        ("e2", 2),
        ("e3", 3),
        ("e4", 4),
    ]
    assert sorted_tuples(warehouse.audit.read(), "load_id", "new_rows_ingested") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    assert "should have come before" not in caplog.text
    source.deliver([response(1, feature("a"), day=1)])
    assert queries.stream_feed_ingest(spark, str(tmp_path), warehouse.root).count() == 4
    assert "should have come before" in caplog.text


def test_streaming_readers_process_rows_exactly_once_across_compactions(
    spark, warehouse
):
    main_table = warehouse.main

    def run_row_count(name: str) -> list[tuple]:
        return sorted_tuples(
            events.quality_monitor(
                *main_table.follow(warehouse.folder("marts", name))
            ).run(),
            "row_count",
        )

    main_table.append(make_df(spark, [quake("a")]))
    assert run_row_count("early") == [(1,)]
    main_table.append(make_df(spark, [quake("b")]))
    compaction = main_table.compact()
    main_table.append(make_df(spark, [quake("c")]))
    assert (compaction.files_before, compaction.files_after, run_row_count("late")) == (
        2,
        1,
        [(3,)],
    )
    main_table.compact()
    main_table.append(make_df(spark, [quake("d")]))
    assert run_row_count("early") == run_row_count("late") == [(4,)]
    main_table.replace(make_df(spark, [quake("e")]))
    assert run_row_count("early") == [(1,)]


def test_join_input_stays_bounded_for_long_running_swarm(spark, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path)
    original_placed = neighbours._placed
    join_row_counts = []

    def record_row_count(df, slots):
        join_row_counts[-1] += df.count()
        return original_placed(df, slots)

    monkeypatch.setattr(neighbours, "_placed", record_row_count)
    for batch_id in range(5):
        join_row_counts.append(0)
        rows = [
            quake(f"e{n}", time=T0 + n * HOUR_MS // 50)
            for n in range(200 * batch_id, 200 * batch_id + 210)
        ]
        swarms_df = neighbours.swarms(source.deliver(rows), str(tmp_path / "out")).run()
    assert sorted_tuples(swarms_df, "events") == [(1010,)]
    assert join_row_counts == [210, 220, 220, 220, 220]


def test_hot_key_revisions_pair_only_with_other_events(spark, tmp_path):
    revisions = [quake("hot", time=T0 + 10 * step, mag=7.0) for step in range(60_000)]
    stream_df = FileStreamSource(spark, tmp_path).deliver(
        [*revisions, quake("a", time=T0 + 13, mag=8.0), quake("b", time=T0 + 24)]
    )
    assert sorted_tuples(
        neighbours.aftershock_pairs(stream_df, str(tmp_path / "out")).run()
    ) == [
        ("a", "b", 11),
        ("a", "hot", 7),
        ("hot", "a", 3),
        ("hot", "b", 4),
    ]


def test_late_row_merges_two_swarm_sessions_in_running_job(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    stream_df = source.deliver(
        [quake(f"e{hour}", time=T0 + hour * HOUR_MS) for hour in (0, 1, 2, 14, 15, 16)]
    )
    job = neighbours.swarms(stream_df, str(tmp_path / "out"))
    query = job.start(every="0 seconds")
    try:
        query.processAllAvailable()
        assert sorted_tuples(job.result(), "events") == [(3,), (3,)]
        source.deliver([quake("e0", time=T0 + 8 * HOUR_MS)])
        query.processAllAvailable()
        assert sorted_tuples(job.result(), "events") == [(6,)]
    finally:
        query.stop()


def test_late_revision_retracts_escalation(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    output_dir = str(tmp_path / "out")
    stream_df = source.deliver(
        [quake("a", updated=10, alert="green"), quake("a", updated=30, alert="orange")]
    )
    assert sorted_tuples(events.alert_escalations(stream_df, output_dir).run()) == [
        ("a", 30, 1, 3, 20)
    ]
    stream_df = source.deliver([quake("a", updated=5, alert="red")])
    assert sorted_tuples(events.alert_escalations(stream_df, output_dir).run()) == []


def test_compaction_preserves_results_when_batches_are_replayed(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    changelog = ChangelogTable(
        table, lambda df: df.agg(F.sum("id").alias("id")), compact_every=2
    )
    for batch_id in range(5):
        batch = Batch(
            spark.range(batch_id, batch_id + 1), batch_id, f"batch-{batch_id}"
        )
        changelog.add(batch.rows, batch)
        changelog.add(batch.rows, batch)
    assert sorted_tuples(changelog.read()) == [(10,)]
    assert table.location.names() == ["part=base", "part=batch-4"]
    replace(changelog, compact_share=0.99).add(
        spark.range(1), Batch(spark.range(1), 6, "batch-6")
    )
    assert len(table.location.names()) == 3
