"""Materialize intermediate results in the shared folder so they survive executor loss.

Results are stored as Parquet tables rather than checkpoints. A table gives the optimizer its actual size, so Spark
broadcasts it only if it is small. A checkpoint propagates a size estimate, which every join in a loop multiplies.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tremorlake.folders import ReadOnlyFolder, OwnedFolder
from tremorlake.session import is_single_machine

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def get_shared_folder(spark: SparkSession) -> ReadOnlyFolder:
    """The folder that every executor can reach: `spark.checkpoint.dir`.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    spark_context = spark.sparkContext
    path = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if path is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        spark_context.setCheckpointDir("file:" + tempfile.mkdtemp(prefix="tremorlake-"))
        path = spark_context.getCheckpointDir()
    return ReadOnlyFolder(spark, path.rstrip("/"))


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a path under the shared folder that is unique across runs."""
    folder = OwnedFolder(get_shared_folder(spark), purpose)
    if exit_stack := _cleanup_stack.get():
        exit_stack.callback(folder.discard)
    return folder.path


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Folders created outside one are retained."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield


def write_observed(
    df: DataFrame, path: str, *aggregates: Column, compression: str | None = None
) -> tuple:
    """Write `df` to a new Parquet folder and return the values of `aggregates`, computed in the same pass."""
    if not aggregates:
        df.write.parquet(path, compression=compression)
        return ()
    observation = Observation()
    names = [f"value_{index}" for index in range(len(aggregates))]
    observed_df = df.observe(
        observation,
        *[expr.alias(name) for expr, name in zip(aggregates, names, strict=True)],
    )
    observed_df.write.parquet(path, compression=compression)
    metrics = observation.get
    return tuple(metrics[name] for name in names)


def materialize_observed(df: DataFrame, *aggregates: Column) -> tuple[DataFrame, tuple]:
    """Compute `df` once and return the materialized DataFrame with the values of `aggregates`."""
    path = new_scratch_path(df.sparkSession, "step")
    metrics = write_observed(df, path, *aggregates)
    return df.sparkSession.read.schema(df.schema).parquet(path), metrics


def materialize(df: DataFrame) -> DataFrame:
    return materialize_observed(df)[0]


def materialize_counted(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows, or only those matching `condition` if given."""
    materialized_df, (count,) = materialize_observed(
        df, F.count("*") if condition is None else F.count(F.when(condition, 1))
    )
    return materialized_df, count


def materialize_partitions(
    df: DataFrame, partition_expr: Column
) -> dict[int, DataFrame]:
    """Write `df` partitioned by the integer `partition_expr` and return a DataFrame per value, in ascending order."""
    spark = df.sparkSession
    folder = ReadOnlyFolder(df.sparkSession, new_scratch_path(df.sparkSession, "parts"))
    df.withColumn("part_number", partition_expr).write.partitionBy(
        "part_number"
    ).parquet(folder.path)
    partition_dirs = {
        int(name.partition("=")[2]): name for name in folder.names() if "=" in name
    }
    return {
        value: spark.read.schema(df.schema).parquet(
            (folder / partition_dirs[value]).path
        )
        for value in sorted(partition_dirs)
    }
