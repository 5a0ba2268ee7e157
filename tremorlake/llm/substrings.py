"""Exact substring deduplication (Lee et al., 2022) using size-tiered suffix arrays.

A byte is a duplicate if it is in a `match_bytes`-byte substring that also occurs in a document with a smaller id.

Suffixes are partitioned by their leading bytes, so all occurrences of a substring go to the same shard. Each shard
processes its suffixes in batches: it builds a suffix array per batch, merge-scans it against the existing levels,
and merges levels of equal size. `remove_duplicate_substrings` does this for a fixed corpus; `SuffixIndex` persists
the levels for incremental deduplication.

Two measures keep duplicate clusters and common phrases from skewing shards. Each task resolves its local duplicates
before the shuffle, and the windows around a hot seed are partitioned individually by their full content.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.folders import ReadOnlyFolder, OwnedFolder
from tremorlake.llm.arrays import find_in_sorted, batch_by_size, runs
from tremorlake.llm.parcels import (
    FAN_OUT,
    PARCEL_SCHEMA,
    Parcel,
    ShardRouter,
    map_shards,
    deliver,
    store,
    to_parcels,
    to_rows,
)
from tremorlake.llm.suffix_arrays import (
    TieredSuffixArray,
    SuffixSampler,
    SuffixArray,
    hash_bytes,
)
from tremorlake.session import create_small_df

MATCH_BYTES = 50
# Bytes of input text per shard. A task needs about twenty times this much memory.
SHARD_BYTES = 6 << 20
BATCHES_PER_SHARD = 8
MAX_HOT_SEEDS = 1 << 20

_CHUNK_BYTES = 1 << 16
_SPAN_SCHEMA = "doc_id long, start int, end int"
_LAYOUT_SCHEMA = "match_bytes int, shard_suffixes long, shards int, fan_out int, hot_seeds array<long>"
_HOT_SEED_SAMPLE_HITS = 200


@dataclass(frozen=True)
class ShardLayout:
    """The partitioning of suffixes into shards. It affects load balancing only, never the result."""

    sampling: SuffixSampler
    shard_suffixes: int
    route: ShardRouter
    hot_seeds: np.ndarray


def plan_layout(
    documents: DataFrame,
    match_bytes: int = MATCH_BYTES,
    shard_bytes: int = SHARD_BYTES,
    growth_factor: float = 1.0,
    fan_out: int = FAN_OUT,
) -> ShardLayout:
    """Size the shards for `growth_factor` times the input text, and detect hot seeds that would overload a shard."""
    sampler = SuffixSampler(match_bytes)
    shard_suffixes = math.ceil(1.5 * shard_bytes / sampler.stride)
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    hot_threshold = shard_suffixes / BATCHES_PER_SHARD / growth_factor
    fraction = min(1.0, _HOT_SEED_SAMPLE_HITS / hot_threshold)

    def hash_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffixes(batches, sampler):
            yield pa.record_batch({"seed": hash_bytes(sampler.seeds(suffixes))})

    counts = (
        _encode_documents(documents)
        .sample(fraction, seed=0)
        .mapInArrow(hash_seeds, "seed long")
        .groupBy("seed")
        .count()
    )
    hot_seeds = (
        counts.where(F.col("count") >= hot_threshold * fraction)
        .orderBy(F.desc("count"), "seed")
        .limit(MAX_HOT_SEEDS)
    )
    router = ShardRouter(math.ceil(growth_factor * total_bytes / shard_bytes), fan_out)
    return ShardLayout(
        sampler, shard_suffixes, router, np.sort(hot_seeds.toArrow()["seed"].to_numpy())
    )


def _encode_documents(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    ).dropna()


def _iter_suffixes(
    batches: Iterable[pa.RecordBatch], sampler: SuffixSampler
) -> Iterator[np.ndarray]:
    """Yield the sampled suffixes of all texts. Long texts are read in chunks that overlap by `match_bytes - 1`."""
    overlap = sampler.match_bytes - 1
    texts = (
        (doc_id.as_py(), text.as_py())
        for batch in batches
        for doc_id, text in zip(*batch.columns, strict=True)
    )
    chunks = (
        (doc_id, offset, text[offset : offset + _CHUNK_BYTES + overlap])
        for doc_id, text in texts
        for offset in range(0, len(text) - overlap, _CHUNK_BYTES)
    )
    return map(
        sampler.sample, batch_by_size(chunks, _CHUNK_BYTES, lambda chunk: len(chunk[2]))
    )


def _partition_suffixes(documents: DataFrame, layout: ShardLayout) -> DataFrame:
    """Return "suffixes" parcels partitioned by shard, plus "spans" parcels for duplicates resolved map-side."""
    sampler, router = layout.sampling, layout.route

    def add_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for suffixes in _iter_suffixes(batches, sampler):
            keys = hash_bytes(sampler.seeds(suffixes))
            hot_idx, _ = find_in_sorted(keys, layout.hot_seeds)
            if len(hot_idx):
                hot_windows = sampler.single_windows(suffixes.take(hot_idx))
                yield hot_windows, hash_bytes(hot_windows["context"])
                suffixes = np.delete(suffixes, hot_idx)
                keys = np.delete(keys, hot_idx)
            yield suffixes, keys

    def deduplicate_and_route(batches: Iterator[pa.RecordBatch]) -> Iterator[Parcel]:
        for buffer in batch_by_size(
            add_partition_keys(batches),
            layout.shard_suffixes,
            lambda pair: len(pair[1]),
        ):
            suffixes, keys = map(np.concatenate, zip(*buffer, strict=True))
            buffer.clear()
            order = np.argsort(keys)
            _, run_lengths = runs(keys[order])
            candidate_idx = order[np.repeat(run_lengths > 1, run_lengths)]
            duplicate_idx = candidate_idx[
                sampler.whole_copies(suffixes.take(candidate_idx))
            ]
            duplicates = suffixes.take(duplicate_idx)
            yield Parcel.of(
                keys.sum() % router.shards,
                "spans",
                sampler.spans(duplicates, duplicates["windows"]),
            )
            remaining_idx = np.delete(np.arange(len(keys)), duplicate_idx)
            table = sampler.to_table(suffixes.take(remaining_idx)).append_column(
                "shard", pa.array(keys[remaining_idx] % router.shards)
            )
            del suffixes
            yield from router.deal("suffixes", table)

    return deliver(
        router,
        "suffixes",
        to_parcels(_encode_documents(documents), deduplicate_and_route),
    )


def _scan(
    parcels: Iterator[Parcel], shard: int, layout: ShardLayout, index: TieredSuffixArray
) -> Iterator[Parcel]:
    """Add a shard's suffixes to `index` in batches, yielding both newly found and incoming duplicate spans."""
    for kind, group in groupby(parcels, lambda parcel: parcel.kind):
        if kind == "suffixes":
            suffix_chunks = (
                layout.sampling.from_table(parcel.open()) for parcel in group
            )
            for batch in batch_by_size(
                suffix_chunks, layout.shard_suffixes // BATCHES_PER_SHARD
            ):
                yield Parcel.of(shard, "spans", index.add(np.concatenate(batch)))
        else:
            yield from group


def find_duplicate_spans(documents: DataFrame, layout: ShardLayout) -> DataFrame:
    """Return possibly overlapping (doc_id, start, end) byte ranges that cover exactly the duplicate bytes."""

    def scan_shard(shard: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
        return _scan(parcels, shard, layout, TieredSuffixArray(layout.sampling))

    return to_rows(
        store(
            map_shards(
                layout.route, [_partition_suffixes(documents, layout)], scan_shard
            )
        ),
        "spans",
        _SPAN_SCHEMA,
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return (doc_id, n_bytes, removed, kept) per row: `removed` holds the merged spans, `kept` the remaining bytes."""
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(packed_span)).alias("spans")
    )
    encoded_df = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    removed_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

    def remove_batch_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts, packed_spans = batch.columns
            results = (
                _remove_text_spans(text.as_py(), doc_spans.as_py() or [])
                for text, doc_spans in zip(texts, packed_spans, strict=True)
            )
            sizes, removed, kept = zip(*results, strict=True)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_bytes": sizes,
                    "removed": pa.array(removed, removed_type),
                    "kept": kept,
                }
            )

    return encoded_df.join(spans_by_doc, "doc_id", "left").mapInArrow(
        remove_batch_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _remove_text_spans(
    text: bytes, packed_spans: list[int]
) -> tuple[int, list[tuple[int, int]], bytes]:
    removed_spans, retained_chunks, cursor = [], [], 0
    for start, end in (divmod(span, 1 << 32) for span in packed_spans):
        if start >= len(text):
            break
        if removed_spans and start <= cursor:
            start = removed_spans.pop()[0]
        else:
            retained_chunks.append(text[cursor:start])
        cursor = max(cursor, min(end, len(text)))
        removed_spans.append((start, cursor))
    return len(text), removed_spans, b"".join([*retained_chunks, text[cursor:]])


def remove_duplicate_substrings(
    documents: DataFrame, match_bytes: int = MATCH_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate substrings from each row of (doc_id, text), returning (doc_id, n_bytes, removed, kept).

    Texts are processed as UTF-8 bytes, so a removal may split a character; decode with `make_valid_utf8(string(kept))`.
    Matches are computed on the original input and never cross document boundaries; repeats within a document are
    allowed. Null text is treated as empty. Rows that share an id count as one document, so spans found in any are
    removed from all. Rows with a null id are excluded from matching and left intact. Texts are searched without
    truncation, empty input returns no rows, and other columns are ignored.
    """
    return remove_spans(
        documents,
        find_duplicate_spans(
            documents, plan_layout(documents, match_bytes, shard_bytes)
        ),
    )


class SuffixIndex:
    """An incremental index that persists each shard's suffix array levels to a folder between document batches.

    Each `add` writes a new generation containing only the changed levels, and commits it with a rename.
    """

    def __init__(self, folder: ReadOnlyFolder):
        self._folder = folder
        layout_row = folder.spark.read.parquet((folder / "layout").path).first()
        router = ShardRouter(layout_row.shards, layout_row.fan_out)
        hot_seeds = np.array(layout_row.hot_seeds, np.int64)
        self.layout = ShardLayout(
            SuffixSampler(layout_row.match_bytes),
            layout_row.shard_suffixes,
            router,
            hot_seeds,
        )

    @classmethod
    def create(cls, folder: ReadOnlyFolder, layout: ShardLayout) -> SuffixIndex:
        router = layout.route
        hot_seeds = layout.hot_seeds.tolist()
        layout_row = (
            layout.sampling.match_bytes,
            layout.shard_suffixes,
            router.shards,
            router.fan_out,
            hot_seeds,
        )
        create_small_df(folder.spark, [layout_row], _LAYOUT_SCHEMA).write.parquet(
            (folder / "layout").path
        )
        return cls(folder)

    def add(self, documents: DataFrame) -> DataFrame:
        """Index `documents` and return the newly detected duplicate spans, for use with `remove_spans`.

        The spans refer only to the new documents, unless one of them has a smaller id than an indexed document.
        """
        layout = self.layout
        generations = self._folder / "generations"

        def update_shard(shard: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
            return _update_levels(parcels, shard, layout)

        staging = OwnedFolder(self._folder, "draft")
        generation = len(generations.names())
        store(
            map_shards(
                layout.route,
                [self.levels(), _partition_suffixes(documents, layout)],
                update_shard,
            ),
            staging.path,
        )
        staging.publish(generations / f"generation={generation}")
        return to_rows(
            self._parcels().where(F.col("generation") == generation).drop("generation"),
            "spans",
            _SPAN_SCHEMA,
        )

    def levels(self) -> DataFrame:
        """Return the latest parcel per shard and size class. An empty parcel is a tombstone for a merged level."""
        levels = self._parcels().where(F.col("kind").startswith("level"))
        latest_generations = levels.groupBy("shard", "kind").agg(
            F.max("generation").alias("generation")
        )
        return levels.join(
            latest_generations, ["shard", "kind", "generation"], "left_semi"
        ).drop("generation")

    def _parcels(self) -> DataFrame:
        spark = self._folder.spark
        generations = self._folder / "generations"
        schema = f"{PARCEL_SCHEMA}, generation int"
        if not generations.exists():
            return create_small_df(spark, [], schema)
        return (
            spark.read.schema(schema)
            .parquet(generations.path)
            .select(*Parcel._fields, "generation")
        )


def _update_levels(
    parcels: Iterator[Parcel], shard: int, layout: ShardLayout
) -> Iterator[Parcel]:
    sampler = layout.sampling
    index = TieredSuffixArray(layout.sampling)
    stored_size_classes = set()
    for is_level, group in groupby(
        parcels, lambda parcel: parcel.kind.startswith("level")
    ):
        if is_level:
            for level in (
                SuffixArray.of(sampler, sampler.from_table(parcel.open()))
                for parcel in group
                if parcel.tables
            ):
                index.levels[level.size_class], level.changed = level, False
            stored_size_classes = set(index.levels)
        else:
            yield from _scan(group, shard, layout, index)
    for size_class in stored_size_classes - set(index.levels):
        yield Parcel.of(shard, f"level{size_class}")
    for size_class, level in index.levels.items():
        if level.changed:
            yield Parcel.of(
                shard, f"level{size_class}", sampler.to_table(level.suffixes)
            )
