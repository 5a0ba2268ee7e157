"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments. Two fingerprints within a small Hamming distance must be even closer in
some segment, so each segment value probes only a small Hamming ball. Candidates are then verified on all 64 bits.

Exact duplicates share a fingerprint, which is searched once. Skewed buckets are split into blocks, and each task
emits only a spanning forest of its verified edges, so near-duplicate clusters are never output as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.arrays import sizes_to_offsets, concat_ranges, batch_slices
from tremorlake.llm.text import make_text_udf
from tremorlake.operators.graph import connected_components
from tremorlake.operators.joins import lookup_join, never_broadcast
from tremorlake.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCK_SIZE = 256

_SHINGLE_BATCH_SIZE = 1 << 14
_COMPARISON_BATCH_SIZE = 1 << 20


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text's word shingles as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 of more than
    half of the shingles. Fewer than `shingle_words` words form a single shingle; null or blank text returns 0.
    """
    return make_text_udf(
        lambda texts: [_fingerprint(text, shingle_words) for text in texts], "long"
    )(text)


def _fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


@dataclass(frozen=True)
class Segment:
    """A `width`-bit slice of a fingerprint starting at bit `shift`, searched within Hamming distance `radius`."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return the XOR masks that enumerate the Hamming ball around a segment value."""
        flipped = (
            bits
            for flips in range(self.radius + 1)
            for bits in combinations(range(self.width), flips)
        )
        return [sum(1 << bit for bit in bits) for bits in flipped]

    def value(self, column: str) -> Column:
        return F.shiftrightunsigned(column, self.shift).bitwiseAND(
            (1 << self.width) - 1
        )


def split_into_segments(count: int, max_distance: int) -> list[Segment]:
    """Build segments with sum(radius + 1) > `max_distance`, so every close pair matches in at least one."""
    widths = [(63 + count - i) // count for i in range(count)]
    radii = [(max_distance - i) // count for i in range(count)]
    segments = [Segment(sum(widths[:i]), widths[i], radii[i]) for i in range(count)]
    return [segment for segment in segments if segment.radius >= 0]


def default_segments(max_distance: int) -> list[Segment]:
    """Return the fewest (hence widest and most selective) segments with a search radius of at most one bit."""
    return split_into_segments(max(2, max_distance // 2 + 1), max_distance)


def build_hamming_edges(
    fingerprints: DataFrame,
    segments: list[Segment],
    max_distance: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build edges (a, b) over distinct `fingerprint` values, with the same connected components as all close pairs."""
    bucket_keys = ["segment", "value"]
    entries = fingerprints.select(
        "fingerprint",
        F.posexplode(
            F.array(*[segment.value("fingerprint") for segment in segments])
        ).alias(*bucket_keys),
    )
    skewed_buckets = materialize(
        entries.groupBy(*bucket_keys)
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .where("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    index_df = materialize(
        lookup_join(entries, skewed_buckets, bucket_keys)
        .groupBy(
            *bucket_keys, F.pmod(F.xxhash64("fingerprint"), num_blocks).alias("block")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    probe_masks = F.array(
        *[
            F.expr(f"array({', '.join(f'{mask}L' for mask in segment.ball())})")
            for segment in segments
        ]
    )
    # Compare each pair of blocks once by probing only from the one with the greater (value, block).
    probes = (
        index_df.withColumn("mask", F.explode(probe_masks[F.col("segment")]))
        .where("(value ^ mask) <= value")
        .selectExpr(
            "segment",
            "value ^ mask AS value",
            "if(mask = 0, block, NULL) AS last",
            "members AS probing",
        )
    )
    probes = lookup_join(probes, skewed_buckets, bucket_keys).withColumn(
        "block",
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.coalesce("last", num_blocks - 1))
        ),
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _close_pairs(batch["probing"], batch["members"], max_distance):
                yield pa.record_batch(list(_spanning_forest(a, b)), names=["a", "b"])

    candidates = never_broadcast(probes).join(index_df, [*bucket_keys, "block"])
    may_match = F.expr(
        f"bit_count(probing[0] ^ members[0]) BETWEEN 1 AND {max_distance} OR size(probing || members) > 2"
    )
    return (
        candidates.where(may_match)
        .select("probing", "members")
        .mapInArrow(verify_candidates, "a long, b long")
    )


def _close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each row's two blocks in bounded batches and yield the pairs within `max_distance`."""
    left_sizes, right_sizes = (
        side.value_lengths().to_numpy().astype(np.int64) for side in (left, right)
    )
    for rows in batch_slices(left_sizes * right_sizes, _COMPARISON_BATCH_SIZE):
        pair_counts = np.repeat(right_sizes[rows], left_sizes[rows])
        right_offsets = np.repeat(
            sizes_to_offsets(right_sizes[rows])[:-1], left_sizes[rows]
        )
        a = np.repeat(left[rows].flatten().to_numpy(), pair_counts)
        b = right[rows].flatten().to_numpy()[concat_ranges(right_offsets, pair_counts)]
        is_close = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        yield a[is_close], b[is_close]


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root][is_non_root]


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint, group) per row, where `group` is a representative fingerprint."""
    hashed_df = materialize(
        documents.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(hashed_df.select("fingerprint").distinct())
    edges = materialize(
        build_hamming_edges(
            distinct_fingerprints, default_segments(max_distance), max_distance
        )
    )
    components = materialize(connected_components(edges)).toDF("fingerprint", "group")
    return lookup_join(hashed_df, components, ["fingerprint"]).withColumn(
        "group", F.coalesce("group", "fingerprint")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning (doc_id, fingerprint, component_id) for each row of (doc_id, text).

    Fingerprints at a Hamming distance of at most `max_distance` are connected, and `component_id` is the smallest
    doc_id in the component. Null and empty texts have fingerprint 0 and are matched as usual. Duplicate rows are
    preserved. Rows with a null id are clustered too, but are ignored when choosing `component_id`. Texts are hashed
    without truncation, empty input returns no rows, and other columns are ignored.
    """
    clustered_df = _assign_groups(documents, shingle_words, max_distance)
    component_ids = clustered_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(clustered_df, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest doc_id (nulls last) and preserving all columns."""
    min_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("least")
    representatives = materialize(
        _assign_groups(documents, shingle_words, max_distance)
        .groupBy("group")
        .agg(min_key)
        .select("least.doc_id", "least.text_hash")
    )
    keyed_df = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    join_key = F.struct("doc_id", "text_hash").alias("identity")
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(
            F.to_json(F.col("row").dropFields("text"))
        )
    )
    return (
        keyed_df.select(join_key, "row")
        .withColumn("copy", row_number)
        .where("copy = 1")
        .join(representatives.select(join_key), "identity", "left_semi")
        .select("row.*")
    )
