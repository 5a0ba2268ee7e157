"""End-to-end CLI tests that run commands in the order an operator would."""

from __future__ import annotations

import pytest

from tests.support import T0, feature, response, write_table
from tremorlake.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status: int = 0) -> str:
        assert main(list(map(str, args))) == status
        return capsys.readouterr().out

    yield run_command
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture
def documents(tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "1.json").write_text(
        response(1, feature("a", mag=7.1, place="Avo, Bel"))["body"]
    )
    return feed_dir


@pytest.fixture
def countries(tmp_path):
    path = tmp_path / "countries.txt"
    path.write_text("Bel\n\nDorn\n")
    return "--countries", path


def test_build_refresh_query_check_and_release(run, tmp_path, documents, countries):
    common_args = ("--root", tmp_path / "lake", "--env", "test")
    assert "SUCCESS: 1 rows ingested." in run(
        "build", *common_args, "--feed-files", documents, *countries
    )
    (documents / "2.json").write_text(
        response(2, feature("b", T0 + 1000, place="Ura, Dorn"))["body"]
    )
    assert "SUCCESS: 1 rows ingested." in run(
        "ingest", *common_args, "--feed-files", documents
    )
    run("refresh", *common_args, *countries)
    star_join_sql = "SELECT event_id || '@' || country FROM fact_seismic_event_view JOIN dim_location_view USING (location_key)"
    assert {"a@Bel", "b@Dorn"} <= set(
        run("sql", *common_args, star_join_sql).replace("|", " ").split()
    )
    assert run("freshness", *common_args).count("pass") == 2
    assert "failed" in run("release", *common_args, *countries, "--fail-fast", status=1)
    assert "added" not in run("diff", *common_args, "--against", "test")


def test_watcher_resumes_from_checkpoint(run, tmp_path, documents, countries):
    common_args = ("--root", tmp_path / "lake")
    run("stream", *common_args, "--feed-files", documents)
    assert run("watch", "alerts", *common_args, *countries).count("Avo, Bel") == 1
    (documents / "2.json").write_text(
        response(2, feature("b", T0 - 1, tsunami=1, place="Avo, Bel"))["body"]
    )
    run("stream", *common_args, "--feed-files", documents)
    assert (
        run("watch", "alerts", *common_args, *countries, "--peek").count("Avo, Bel")
        == 1
    )
    assert run("watch", "alerts", *common_args, *countries).count("Avo, Bel") == 2


def test_watcher_does_not_double_count_after_main_table_compaction(
    spark, run, tmp_path, documents
):
    common_args = ("--root", tmp_path / "lake")
    (documents / "2.json").write_text(response(2, feature("b"), feature("c"))["body"])
    run("ingest", *common_args, "--feed-files", documents)
    run("watch", "quality", *common_args)
    run("compact", "raw", "main", *common_args)
    run("watch", "quality", *common_args, "--output", tmp_path / "counts")
    assert [
        row.row_count for row in spark.read.parquet(str(tmp_path / "counts")).collect()
    ] == [3]


def test_backfill_from_responses_table(run, tmp_path):
    write_table(
        tmp_path / "archive.parquet",
        "feed_responses",
        [response(1, feature("a")), response(2, day=2)],
    )
    assert (
        run(
            "backfill", "--root", tmp_path, "--feed-table", tmp_path / "archive.parquet"
        ).count("SUCCESS")
        == 2
    )
    assert (
        run("compact", "admin", "audit", "--root", tmp_path)
        == "2 rows rewritten, from 1 files into 1.\n"
    )


def test_lists_builtin_queries_and_writes_query_output(spark, run, tmp_path, odd_dir):
    assert "landing_preview" in run("list")
    run("query", "landing_preview", odd_dir, "--output", tmp_path / "preview")
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 5
