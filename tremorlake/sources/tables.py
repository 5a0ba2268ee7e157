"""Versioned Parquet tables with atomic writes.

Tables are stored as `<folder>/v<number>/part=<name>/*.parquet`, and the highest version is current.
Compaction leaves the data unchanged and creates a minor version: `v<number>.<compactions>`.
Each write is staged in a hidden directory and committed with a single rename, so an interrupted job
leaves the table unchanged, and a job can overwrite a table it reads from. As with Spark's streaming
checkpoints, this requires a file system with atomic renames and one writer per table at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorlake.folders import ReadOnlyFolder, OwnedFolder
from tremorlake.scratch import write_observed
from tremorlake.session import default_settings, get_listing_settings, create_small_df

# Name of the initial partition of a table version.
BASE = "base"
_CANDIDATE = "candidate"

BATCH_BYTES_SETTING = "spark.tremorlake.streamBatchBytes"
BATCH_BYTES_PER_CORE = 1 << 30


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes, which bounds the work lost if a backlog run is interrupted."""
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, *, bounded: bool = True
) -> DataFrame:
    """Stream a Parquet file or directory, oldest files first. Unless `bounded`, a batch reads all pending files."""
    reader = spark.readStream.schema(schema)
    if bounded:
        reader = reader.option("maxBytesPerTrigger", get_batch_bytes(spark))
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    parent, _, name = ReadOnlyFolder(spark, path).absolute().rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}", recursiveFileLookup=True)


@dataclass(frozen=True)
class WriteResult:
    """Result of a write: the rows read back from storage, the row count and any observed metrics."""

    rows: DataFrame
    count: int
    observed: Sequence = ()


@dataclass(frozen=True)
class Compacted(WriteResult):
    """Result of a compaction: the rewritten rows and the file counts before and after."""

    files_before: int = 0
    files_after: int = 0


class Version(NamedTuple):
    number: int = 0
    compactions: int = 0

    def __str__(self) -> str:
        return f"v{self.number:06d}" + (
            f".{self.compactions}" if self.compactions else ""
        )

    @classmethod
    def all_in(cls, folder: ReadOnlyFolder) -> list[Version]:
        matches = (re.fullmatch(r"v(\d+)(?:\.(\d+))?", name) for name in folder.names())
        return sorted(cls(*map(int, match.groups("0"))) for match in matches if match)


class Table:
    """A versioned Parquet table. Uses `schema` if given, otherwise the schema of the written data.

    `origin` provides the table's initial rows. They are read in place and never copied or modified, so
    registering a large historical dataset is free. They are included until the table is first overwritten.

    `layout` lists SQL expressions. Each write clusters rows by the first and sorts them by all, so that
    filters on them can skip files and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        origin: DataFrame | None = None,
        layout: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = ReadOnlyFolder(spark, folder)
        self._schema = StructType.fromDDL(schema) if schema else None
        self._origin = None if origin is None else self._conform(origin)
        self._layout = layout

    @property
    def location(self) -> ReadOnlyFolder:
        """The directory of the current version, readable by any Parquet reader."""
        return self._version(self._current())

    def part(self, name: str) -> ReadOnlyFolder:
        return self.location / f"part={name}"

    def superseded(self) -> list[str]:
        """Return the paths of old versions and uncommitted candidates. The caller is responsible for cleanup."""
        candidates = [
            self.folder / name
            for name in self.folder.names()
            if name.startswith(_CANDIDATE)
        ]
        return [
            folder.path
            for folder in [
                *map(self._version, Version.all_in(self.folder)[:-1]),
                *candidates,
            ]
        ]

    def exists(self) -> bool:
        return self._origin is not None or self.location.exists()

    def create_if_absent(self) -> None:
        if not self.exists():
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in the returned DataFrame."""
        version = self._current()
        version_dir = self._version(version)
        if version_dir.exists():
            stored_df = self._scan(version_dir, self._schema)
            return (
                stored_df
                if self._origin is None or version > Version()
                else self._origin.unionByName(stored_df)
            )
        if self._origin is not None:
            return self._origin
        if self._schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}.")
        return create_small_df(self.spark, [], self._schema.toDDL())

    def follow(
        self, checkpoint_root: str, *, bounded: bool = True
    ) -> tuple[DataFrame, str]:
        """Return a stream of the stored rows and future appends, and a job directory under `checkpoint_root`.

        The directory is named after the job's starting version. The job keeps its state across compactions
        and skips the rows they rewrite. If the table is overwritten, it starts with a new checkpoint.
        """
        df = self.read()
        if not self.location.exists():
            self.append(df.limit(0), BASE)
        current_version = self._current()
        checkpoint_versions = [
            version
            for version in Version.all_in(ReadOnlyFolder(self.spark, checkpoint_root))
            if version.number == current_version.number
        ]
        start_version = min(checkpoint_versions, default=current_version)
        stream_df = stream_parquet(
            self.spark,
            f"{self.folder.path}/{Version(start_version.number)}*",
            df.schema,
            bounded=bounded,
        )
        path = F.col("_metadata.file_path")
        compactions = F.zeroifnull(
            F.regexp_extract(path, r"\.(\d+)/part=[^/]*/[^/]*$", 1).try_cast("int")
        )
        is_later_append = (compactions > start_version.compactions) & ~path.rlike(
            f"/part={BASE}/[^/]*$"
        )
        return (
            stream_df.where(
                (compactions == start_version.compactions) | is_later_append
            ),
            f"{checkpoint_root}/{start_version}",
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        observe: Sequence[Column] = (),
        unless_empty: bool = False,
    ) -> WriteResult:
        """Overwrite the table with `rows`, computing the aggregates in `observe` in the same pass."""
        rows = self._arrange(rows)
        target_dir = self._next()
        with self._draft() as staging_dir:
            count, *metrics = self._write(rows, staging_dir / f"part={BASE}", *observe)
            if unless_empty and count == 0:
                return WriteResult(rows.limit(0), 0, metrics)
            staging_dir.publish(target_dir)
        return WriteResult(self._scan(target_dir, rows.schema), count, metrics)

    def replace_in_parts(self, rows: DataFrame, partition_col: Column) -> None:
        """Overwrite the table with `rows`, partitioned by `partition_col` as if each partition were its own append."""
        rows = self._conform(rows)
        with self._draft() as staging_dir:
            rows.withColumn("part", partition_col).hint(
                "rebalance", "part"
            ).write.partitionBy("part").parquet(staging_dir.path)
            staging_dir.publish(self._next())

    def propose(self, rows: DataFrame) -> tuple[WriteResult, Callable[[], DataFrame]]:
        """Stage `rows`, hidden from readers, and return the write result and a callback that commits the overwrite."""
        rows = self._arrange(rows)
        candidate_dir = OwnedFolder(self.folder, _CANDIDATE)
        (count,) = self._write(rows, candidate_dir / f"part={BASE}")
        return WriteResult(self._scan(candidate_dir, rows.schema), count), partial(
            self._adopt, candidate_dir, rows.schema
        )

    @staticmethod
    def replace_each(
        tables: Mapping[str, Table], rows: DataFrame, routing_col: Column
    ) -> dict[str, DataFrame]:
        """Overwrite each of `tables` with the rows whose `routing_col` matches its name, in one pass over `rows`."""
        writer_settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(len(tables) + 1)
        }
        with next(iter(tables.values()))._draft() as staging_dir, default_settings(
            rows.sparkSession, writer_settings
        ):
            rows.withColumns(
                {"side": routing_col, "part": F.lit(BASE)}
            ).write.partitionBy("side", "part").parquet(staging_dir.path)
            return {
                name: (
                    table._adopt(staging_dir, rows.schema, f"side={name}")
                    if (staging_dir / f"side={name}").exists()
                    else table.replace(rows.limit(0)).rows
                )
                for name, table in tables.items()
            }

    def append(self, rows: DataFrame, partition_name: str | None = None) -> WriteResult:
        """Append `rows`. Idempotent when `partition_name` is given: a retry returns what the first call stored."""
        rows = self._arrange(rows)
        target_dir = self.part(partition_name or f"load-{uuid.uuid4().hex}")
        with self._draft() as staging_dir:
            # Evaluate the rows even on a retry, since a stream only commits its state when the batch is consumed.
            (count,) = self._write(rows, staging_dir)
            if count == 0 and partition_name is None:
                return WriteResult(rows.limit(0), 0)
            already_committed = target_dir.exists()
            if not already_committed:
                staging_dir.publish(target_dir)
        stored_df = self._scan(target_dir, rows.schema)
        return WriteResult(stored_df, stored_df.count() if already_committed else count)

    def compact(self) -> Compacted:
        """Compact the appended partitions into a few large files, merging their schemas if none is declared."""
        current_version, df = self._current(), self.read()
        if self._schema is None:
            df = self.spark.read.parquet(
                self.location.path, recursiveFileLookup=True, mergeSchema=True
            )
        rebalanced_df = self._arrange(df) if self._layout else df.hint("rebalance")
        with self._draft() as staging_dir:
            (count,) = self._write(rebalanced_df, staging_dir / f"part={BASE}")
            staging_dir.publish(
                self._version(
                    Version(current_version.number, current_version.compactions + 1)
                )
            )
        compacted_df = self._scan(self.location, df.schema)
        return Compacted(
            compacted_df,
            count,
            files_before=len(df.inputFiles()),
            files_after=len(compacted_df.inputFiles()),
        )

    @contextmanager
    def _draft(self) -> Iterator[OwnedFolder]:
        staging_dir = OwnedFolder(self.folder, "_draft")
        try:
            yield staging_dir
        finally:
            staging_dir.discard()

    def _write(
        self, rows: DataFrame, folder: ReadOnlyFolder, *observe: Column
    ) -> tuple:
        """Write `rows` and return (count, *metrics). Defaults to zstd, which unlike Snappy compresses hashed keys."""
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        return write_observed(
            rows, folder.path, F.count("*"), *observe, compression=codec
        )

    def _adopt(
        self, staging_dir: OwnedFolder, schema: StructType, subdir: str | None = None
    ) -> DataFrame:
        staging_dir.publish(self._next(), subdir)
        return self._scan(self.location, schema)

    def _current(self) -> Version:
        return max(Version.all_in(self.folder), default=Version())

    def _version(self, version: Version) -> ReadOnlyFolder:
        return self.folder / str(version)

    def _next(self) -> ReadOnlyFolder:
        return self._version(Version(self._current().number + 1))

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows if self._schema is None else rows.to(self._schema)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Apply the table's schema and layout.

        Rebalancing coalesces small partitions and splits skewed ones, without the sampling pass of a range shuffle.
        """
        rows = self._conform(rows)
        if not self._layout:
            return rows
        cluster_key, *sort_keys = map(F.expr, self._layout)
        rebalanced_df = rows.withColumn("_group", cluster_key).hint(
            "rebalance", "_group"
        )
        return rebalanced_df.sortWithinPartitions("_group", *sort_keys).drop("_group")

    def _scan(self, folder: ReadOnlyFolder, schema: StructType | None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        with default_settings(self.spark, get_listing_settings(self.spark)):
            return reader.parquet(folder.path, recursiveFileLookup=True)
