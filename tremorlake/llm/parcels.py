"""Shuffle per-token or per-suffix records in compressed batches called parcels.

As individual Spark rows, these records would cost many times more space and time than their source text. Each
task instead serializes the records for one shard into a single binary value, which Spark shuffles and stores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.arrays import stable_argsort, batch_by_size, runs
from tremorlake.operators.joins import union_all
from tremorlake.scratch import new_scratch_path
from tremorlake.session import default_settings, get_shuffle_partitions

PARCEL_SCHEMA = "shard long, kind string, tables array<binary>"
FAN_OUT = 256

_PARCEL_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "kind": pa.string(), "tables": pa.list_(pa.binary())}
)
_BATCH_BYTES = 4 << 20
_RELAY_BYTES = 48 << 20
_POOLED_ROWS = 1 << 21


class Parcel(NamedTuple):
    """Small tables serialized as Parquet, or as Arrow IPC by `ArrowShardRouter`. `kind` identifies the payload."""

    shard: int
    kind: str
    tables: list[bytes]

    @classmethod
    def of(cls, shard: int, kind: str, *tables: pa.Table) -> Parcel:
        return cls(int(shard), kind, [_serialize_table(table) for table in tables])

    def open(self, index: int = 0) -> pa.Table:
        return pq.ParquetFile(pa.BufferReader(self.tables[index])).read(
            use_threads=False
        )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    # A higher compression level is only worth the cost for text fragments.
    has_text = any(pa.types.is_fixed_size_binary(field.type) for field in table.schema)
    pq.write_table(
        table,
        sink,
        compression="zstd",
        compression_level=4 if has_text else 1,
        use_dictionary=[
            field.name for field in table.schema if pa.types.is_floating(field.type)
        ],
        column_encoding={
            field.name: (
                "DELTA_BINARY_PACKED"
                if _is_sorted(table[field.name].to_numpy())
                else "BYTE_STREAM_SPLIT"
            )
            for field in table.schema
            if pa.types.is_integer(field.type)
        },
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _is_sorted(values: np.ndarray) -> bool:
    return bool((values[1:] >= values[:-1]).all())


def _parcels_to_batches(parcels: Iterable[Parcel]) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_size(
        parcels, _BATCH_BYTES, lambda parcel: sum(map(len, parcel.tables))
    ):
        yield pa.record_batch(
            [list(column) for column in zip(*batch, strict=True)],
            schema=_PARCEL_ARROW_SCHEMA,
        )


def _batches_to_parcels(batches: Iterable[pa.RecordBatch]) -> Iterator[Parcel]:
    for batch in batches:
        for values in zip(*batch.columns, strict=True):
            yield Parcel(*(value.as_py() for value in values))


def to_parcels(
    rows: DataFrame, serialize: Callable[[Iterator[pa.RecordBatch]], Iterable[Parcel]]
) -> DataFrame:
    """Convert each partition's record batches to parcels using `serialize`."""
    return rows.mapInArrow(
        lambda batches: _parcels_to_batches(serialize(batches)), PARCEL_SCHEMA
    )


def map_parcels(
    parcels_df: DataFrame, func: Callable[[Parcel], Iterable[Parcel]]
) -> DataFrame:
    """Flat-map `func` over the parcels without a shuffle."""
    return to_parcels(
        parcels_df,
        lambda batches: (
            result for parcel in _batches_to_parcels(batches) for result in func(parcel)
        ),
    )


def to_rows(parcels_df: DataFrame, kind: str, schema: str) -> DataFrame:
    """Deserialize the parcels of the given `kind` into regular Spark rows."""

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parcel in _batches_to_parcels(batches):
            yield from parcel.open().to_batches()

    return filter_by_kind(parcels_df, kind).mapInArrow(deserialize, schema)


def filter_by_kind(parcels_df: DataFrame, kind: str) -> DataFrame:
    return parcels_df.where(F.col("kind") == kind)


def store(parcels_df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize parcels to a new directory (shared scratch space by default) and clean up their shuffle files."""
    spark = parcels_df.sparkSession
    path = path or new_scratch_path(spark, "parcels")
    with default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        parcels_df.write.partitionBy("kind").parquet(path, compression="none")
    return spark.read.schema(PARCEL_SCHEMA).parquet(path).select(*Parcel._fields)


@dataclass(frozen=True)
class ShardRouter:
    """Routes rows to approximately `shards` destination shards.

    A sender partitions its rows into at most `fan_out` parcels, so parcels stay large regardless of the shard
    count. With more shards than that, additional shuffles merge and repartition the parcels, as in a radix sort.
    """

    shards: int
    fan_out: int = FAN_OUT

    def deal(self, kind: str, rows: pa.Table, hop: int = 1) -> Iterator[Parcel]:
        """Partition `rows` into parcels based on their `shard` column."""
        destinations = self._stops(rows, hop)
        sort_idx = stable_argsort(destinations)
        rows = rows.combine_chunks()
        for start, size in zip(*runs(destinations[sort_idx]), strict=True):
            yield Parcel.of(
                destinations[sort_idx[start]],
                kind,
                rows.take(sort_idx[start : start + size]),
            )

    def pooled(self, parcels: Iterable[Parcel]) -> Iterator[pa.Table]:
        """Deserialize any number of parcels from `deal` into a stream of bounded-size tables."""
        return map(
            pa.concat_tables,
            batch_by_size(
                map(Parcel.open, parcels), _RELAY_BYTES, lambda table: table.nbytes
            ),
        )

    def ends_at(self, hop: int) -> bool:
        return self.fan_out**hop >= self.shards

    def _stops(self, rows: pa.Table, hop: int) -> np.ndarray:
        shard_ids = rows["shard"].to_numpy()
        return shard_ids if self.ends_at(hop) else shard_ids % self.fan_out**hop


class ArrowShardRouter(ShardRouter):
    """A router for narrow rows, whose parcels are too small to justify the overhead of a Parquet file.

    Rows are serialized as compressed Arrow IPC streams, and the `shard` column is dropped on the final hop.
    Integers must be non-null and are read back as int32 if they fit, otherwise as int64. Column names must not
    contain dots.
    """

    def deal(
        self, kind: str, rows: pa.Table, hop: int = 1, **constants: int
    ) -> Iterator[Parcel]:
        """Partition `rows` into parcels, appending each of `constants` as a literal column."""
        destinations = self._stops(rows, hop)
        rows = (
            rows.drop_columns("shard") if self.ends_at(hop) else rows
        ).combine_chunks()
        if not _is_grouped(destinations, self.fan_out):
            destinations = destinations.astype(np.min_scalar_type(destinations.max()))
            sort_idx = stable_argsort(destinations)
            rows = pc.take(rows, sort_idx, boundscheck=False)
            destinations = destinations.take(sort_idx)
        for name, value in constants.items():
            rows = rows.append_column(
                name,
                pa.array(np.full(len(destinations), value, np.min_scalar_type(value))),
            )
        rows = _split_byte_planes(rows)
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for start, size in zip(*runs(destinations), strict=True):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
                stream.write_table(rows.slice(start, size))
            yield Parcel(int(destinations[start]), kind, [sink.getvalue().to_pybytes()])

    def pooled(self, parcels: Iterable[Parcel]) -> Iterator[pa.Table]:
        return map(
            _merge_byte_planes, batch_by_size(_read_ipc_streams(parcels), _POOLED_ROWS)
        )

    def stacked(self, parcels: Iterable[Parcel]) -> pa.Table:
        """Deserialize one or more parcels from `deal` into a single table."""
        return _merge_byte_planes(_read_ipc_streams(parcels))


def _is_grouped(destinations: np.ndarray, max_groups: int) -> bool:
    """Check whether equal values are contiguous and form at most `max_groups` runs, as is typical of responses."""
    is_boundary = destinations[1:] != destinations[:-1]
    if np.count_nonzero(is_boundary) >= max_groups:
        return False
    group_keys = np.append(destinations[:1], destinations[1:][is_boundary])
    return len(np.unique(group_keys)) == len(group_keys)


def _read_ipc_streams(parcels: Iterable[Parcel]) -> Iterator[pa.Table]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return (
        pa.ipc.open_stream(parcel.tables[0], options=options).read_all()
        for parcel in parcels
    )


def _split_byte_planes(rows: pa.Table) -> pa.Table:
    """Split each integer column into one `<name>.<byte_idx>` column per used byte, which compresses much better."""
    columns = {}
    for name, column in zip(rows.column_names, rows.columns, strict=True):
        if pa.types.is_integer(column.type):
            values = column.to_numpy()
            used_bits = int(np.bitwise_or.reduce(values)) % (1 << 64) | 1
            for byte_idx in range((used_bits.bit_length() + 7) // 8):
                columns[f"{name}.{byte_idx}"] = (values >> 8 * byte_idx).astype(
                    np.uint8
                )
        else:
            columns[name] = column
    return pa.table(columns)


def _merge_byte_planes(tables: Iterable[pa.Table]) -> pa.Table:
    """Concatenate `tables` and reverse `_split_byte_planes`. Byte planes missing from a table are zero-filled."""
    rows = pa.concat_tables(tables, promote_options="default")
    columns = {}
    for name in dict.fromkeys(name.partition(".")[0] for name in rows.column_names):
        if num_planes := sum(
            column_name.startswith(f"{name}.") for column_name in rows.column_names
        ):
            planes = (
                rows[f"{name}.{byte_idx}"] for byte_idx in reversed(range(num_planes))
            )
            high_plane, *lower_planes = (
                (col.fill_null(0) if col.null_count else col).to_numpy()
                for col in planes
            )
            bit_width = int(high_plane.max()).bit_length() + 8 * len(lower_planes)
            columns[name] = high_plane.astype(np.int32 if bit_width < 32 else np.int64)
            for plane in lower_planes:
                columns[name] <<= 8
                columns[name] |= plane
        else:
            columns[name] = rows[name]
    return pa.table(columns)


def deliver(
    router: ShardRouter, kind: str, parcels_df: DataFrame, hop: int = 1
) -> DataFrame:
    """Reshuffle parcels from `router.deal` until each holds a single shard. Other kinds pass through unchanged."""
    if router.ends_at(hop):
        return parcels_df

    def repartition_parcels(_: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
        for matches_kind, group in groupby(parcels, lambda parcel: parcel.kind == kind):
            if matches_kind:
                for rows in router.pooled(group):
                    yield from router.deal(kind, rows, hop + 1)
            else:
                yield from group

    return deliver(
        router, kind, map_shards(router, [parcels_df], repartition_parcels), hop + 1
    )


def map_shards(
    router: ShardRouter,
    input_dfs: Iterable[DataFrame],
    func: Callable[[int, Iterator[Parcel]], Iterable[Parcel]],
) -> DataFrame:
    """Stream each shard's parcels through `func`, ordered by position in `input_dfs` and then by kind."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Parcel]:
        for shard, parcels in groupby(
            _batches_to_parcels(batches), lambda parcel: parcel.shard
        ):
            yield from func(shard, parcels)

    combined_df = union_all(
        df.withColumn("input", F.lit(index)) for index, df in enumerate(input_dfs)
    )
    num_partitions = min(
        router.shards, get_shuffle_partitions(combined_df.sparkSession)
    )
    partitioned_df = combined_df.repartitionById(
        num_partitions, F.pmod("shard", F.lit(num_partitions)).cast("int")
    )
    return to_parcels(
        partitioned_df.sortWithinPartitions("shard", "input", "kind").select(
            *Parcel._fields
        ),
        process_partition,
    )
