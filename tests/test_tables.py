"""Tests for table storage, environments and the scratch directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import data_file_mtimes, fail_first_task_attempts, sorted_tuples
from tremorlake.scratch import (
    materialize,
    materialize_counted,
    get_shared_folder,
    temporary_scratch,
)
from tremorlake.session import run_concurrently
from tremorlake.sources.tables import Table
from tremorlake.sources.warehouse import Warehouse


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), "id bigint")


def ids(df) -> list[int]:
    return [row_id for (row_id,) in sorted_tuples(df)]


def test_new_table_is_empty_and_persists_declared_schema(spark, table):
    assert not table.exists()
    table.create_if_absent()
    stored_df = Table(spark, table.folder.path).read()
    assert (stored_df.dtypes, stored_df.count()) == ([("id", "bigint")], 0)


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    write_result = table.replace(
        snapshot_df.withColumn("id", F.col("id") + 10), observe=[F.max("id")]
    )
    assert (write_result.count, write_result.observed) == (2, [11])
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [10, 11])
    assert len(table.superseded()) == 1


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(spark.range(2))
    mtimes_before = data_file_mtimes(table.folder.path)
    with pytest.raises(Exception, match="broken row"):
        write(
            table,
            spark.range(8).selectExpr(
                "if(id < 7, id, raise_error('broken row')) AS id"
            ),
        )
    assert ids(table.read()) == [0, 1]
    assert data_file_mtimes(table.location.path) == mtimes_before


def test_task_retries_do_not_duplicate_rows_or_counts(spark, table):
    assert table.append(fail_first_task_attempts(spark.range(100))).count == 100
    assert ids(table.read()) == list(range(100))


def test_appending_named_partition_is_idempotent(spark, table):
    table.append(spark.range(2), "first")
    assert table.append(spark.range(5, 9), "first").count == 2
    table.append(spark.range(1))
    assert ids(table.read()) == [0, 0, 1]


def test_compaction_preserves_rows_and_merges_schemas(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1), "a")
    table.append(spark.range(1, 2).withColumn("note", F.lit("added later")), "b")
    assert sorted_tuples(table.compact().rows) == [(0, None), (1, "added later")]
    assert table.location.names() == ["part=base"]


def test_origin_rows_are_included_until_table_is_replaced(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint", origin=spark.range(2))
    table.append(spark.range(5, 6))
    table.replace(spark.range(0), unless_empty=True)
    assert ids(table.read()) == [0, 1, 5]
    table.replace(spark.range(7, 8))
    assert ids(table.read()) == [7]


def test_environments_use_separate_directories_and_databases(spark, tmp_path):
    dev, prod = (Warehouse(spark, str(tmp_path), env) for env in ("dev", "prod"))
    dev.table("marts", "numbers").replace(spark.range(1))
    assert not prod.table("marts", "numbers").exists()
    assert (dev.database("marts"), prod.database("marts")) == (
        "quakes_dev_marts",
        "quakes_prod_marts",
    )
    with pytest.raises(ValueError, match="Unknown environment"):
        Warehouse(spark, str(tmp_path), "stage")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized_df, odd_count = materialize_counted(
        spark.range(5), F.col("id") % 2 == 1
    )
    assert odd_count == 2
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_scratch_removes_only_data_created_in_its_scope(spark):
    existing_df = materialize(spark.range(3))
    shared_folder = get_shared_folder(spark)
    names_before = shared_folder.names()
    with temporary_scratch():
        materialize(spark.range(1))
        run_concurrently(
            spark, {"in another thread": lambda: materialize(spark.range(1))}
        )
        assert len(shared_folder.names()) == len(names_before) + 2
    assert shared_folder.names() == names_before
    assert existing_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
