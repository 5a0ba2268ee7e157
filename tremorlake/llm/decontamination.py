"""Detect benchmark contamination in training documents.

A window is a span with the same word count as a benchmark item, or the whole text if the text is shorter. It
matches when its exact weighted Jaccard similarity to the item meets the threshold. A matching window must contain
one of the item's rarest shingles, so those shingles are indexed and every window containing one is evaluated
(prefix filtering). There are no false negatives.

When `radius` is set, a window's SimHash must also be within that Hamming distance of the item's. Items are then
indexed by the four 16-bit blocks of their SimHash. A window within the radius is within a quarter of the radius in
at least one block, so each item is indexed under every block value within that distance.

The corpus is never shuffled. Instead, the index is sent to the tasks in chunks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.arrays import (
    find_in_sorted,
    hash_windows,
    sizes_to_offsets,
    concat_ranges,
)
from tremorlake.llm.text import TokenizedTexts, make_text_udf
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.ordered import ordered_groups, running_sum
from tremorlake.scratch import materialize, materialize_counted, materialize_observed

# Maximum number of index entries and shingles sent to the tasks per chunk. The last item may exceed the limit.
INDEX_CHUNK_ENTRIES = 4_000_000
# Per-item overhead of a `ShingleSearch`, excluding shingles, measured in index entries.
_ITEM_ENTRIES = 128

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_WINDOW_BATCH_SIZE = 1 << 16
# Added to every similarity upper bound so that rounding errors never prune a matching window.
_EPSILON = 1e-6
_MATCHES_SCHEMA = "array<struct<item_id: long, similarity: double, distance: int, start: long, end: long>>"

# Sorted `[start, end)` code point ranges of scripts that do not separate words with spaces.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x0F00),  # Thai, Lao
        (0x1000, 0x10A0),  # Myanmar
        (0x1780, 0x1800),  # Khmer
        (0x1950, 0x1AB0),  # Tai scripts, Buginese
        (0x1B00, 0x1B80),  # Balinese
        (0x3000, 0x3130),  # Ideographic marks, kana, Bopomofo
        (0x31A0, 0xA490),  # Han, Yi
        (0xA980, 0xAA00),  # Javanese
        (0xF900, 0xFB00),  # Han variants
        (0xFF66, 0xFFA0),  # Half-width kana
        (0x20000, 0x40000),  # Rare Han
    ]
)


class Terms(TokenizedTexts):
    """Tokenized texts in which each character of an unspaced script is a separate word."""

    def __init__(self, texts: Sequence[str]):
        super().__init__(texts)
        candidates = np.flatnonzero(self._letters >= _UNSPACED_SCRIPT_RANGES[0])
        unspaced = candidates[
            np.searchsorted(
                _UNSPACED_SCRIPT_RANGES, self._letters[candidates], side="right"
            )
            % 2
            == 1
        ]
        if len(unspaced):
            splits = np.union1d(unspaced, unspaced + 1)
            splits = splits[
                (self._letters[splits - 1] != 0) & (self._letters[splits] != 0)
            ]
            self.starts, self.ends = (
                np.sort(np.concatenate([bounds, splits]))
                for bounds in (self.starts, self.ends)
            )
            self.first = np.searchsorted(self.starts, self.text_starts)
            self.hashes = self.hash_spans(self.starts, self.ends)

    def spelled(self, start: int, end: int) -> list[str]:
        starts, ends = (
            (bounds[start:end] - self.starts[start]).tolist()
            for bounds in (self.starts, self.ends)
        )
        text = (
            self._letters[self.starts[start] : self.ends[end - 1]]
            .tobytes()
            .decode("utf-32-le")
        )
        return [
            text[word_start:word_end]
            for word_start, word_end in zip(starts, ends, strict=True)
        ]


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a window to a benchmark item. Case and punctuation are always ignored.

    A window matches if it reaches `min_similarity`. Setting `radius` also limits the SimHash Hamming distance, which
    misses some near-duplicates by chance: at a similarity of 0.8, ten bits differ on average, and occasionally twenty.
    """

    shingle_words: int = 5
    radius: int | None = None
    min_similarity: float = 0.8

    def shingles(self, words: Sequence[str]) -> list[str]:
        """Return the word shingles. An input shorter than `shingle_words` forms a single shingle."""
        return list(
            map(
                " ".join,
                zip(
                    *[
                        words[shift:]
                        for shift in range(min(self.shingle_words, len(words)))
                    ]
                ),
            )
        )

    def block_ball(self) -> np.ndarray:
        """Return the XOR masks that map a block value to every value it is indexed under (its Hamming ball)."""
        return np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= self.radius // _BLOCKS
        )


def simhash(hashes: np.ndarray) -> np.uint64:
    """Return the SimHash fingerprint: the bits that are set in more than half of `hashes`."""
    bit_counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.uint64)[0]


# Bit-sliced counters, one per window and hash bit. Array i holds binary digit i of every counter, so a single
# operation on a 64-bit word updates all 64 counters of a window.
Counts = list[np.ndarray]


def _add_counts(a: Counts, b: Counts, max_sum: int) -> Counts:
    """Add bit-sliced counters using ripple-carry addition. No sum may exceed `max_sum`."""
    digits, carry = [], []
    for bit in range(max_sum.bit_length()):
        digit, *addends = a[bit : bit + 1] + b[bit : bit + 1] + carry
        carry = []
        for addend in addends:
            carry = [digit & addend | carry[0] if carry else digit & addend]
            digit = digit ^ addend
        digits.append(digit)
    return digits


def _exceeds(counts: Counts, limit: int) -> np.ndarray:
    mask = np.zeros_like(counts[0])
    for bit, digit in enumerate(counts):
        (np.bitwise_and if limit >> bit & 1 else np.bitwise_or)(mask, digit, out=mask)
    return mask


def _window_simhashes(
    hashes: np.ndarray, num_windows: int, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the SimHashes of the first `num_windows` sliding windows for each of the ascending `sizes`.

    Windows are extended from one size to the next by adding runs whose lengths are powers of two.
    """
    run_counts, counts, length = {1: [hashes[: num_windows + sizes[-1]]]}, [], 0
    for size in sizes:
        while 2 * (half := max(run_counts)) <= size - length:
            halves = [digit[:-half] for digit in run_counts[half]], [
                digit[half:] for digit in run_counts[half]
            ]
            run_counts[2 * half] = _add_counts(*halves, 2 * half)
        for run in [run for run in run_counts if run & (size - length)]:
            counts = _add_counts(
                counts,
                [digit[length : length + num_windows] for digit in run_counts[run]],
                length + run,
            )
            length += run
        yield _exceeds(counts, size // 2)


class BlockIndex:
    """Index for Hamming radius search over SimHash fingerprints, keyed by block value and block number."""

    # Bit i of byte i is set, so each of a fingerprint's four values keeps only the flag for its own block.
    _OWN_MARKS = np.array([1, 2, 4, 8], np.uint8).view(np.uint32)

    def __init__(self, fingerprints: np.ndarray, config: MatchConfig):
        self._prints = fingerprints
        self._radius = config.radius
        masks = config.block_ball()
        entries = (
            fingerprints.view(np.uint16).reshape(-1, _BLOCKS, 1) ^ masks
        ) * _BLOCKS + np.arange(_BLOCKS)[:, None]
        keys, self._sizes = np.unique(entries, return_counts=True)
        self._key_numbers = np.zeros(
            _BLOCKS * _BLOCK_VALUES, np.min_scalar_type(len(keys))
        )
        self._key_numbers[keys] = np.arange(len(keys))
        self._starts = sizes_to_offsets(self._sizes)
        self._members = np.argsort(entries, axis=None) // entries[0].size
        values, blocks = np.divmod(keys, _BLOCKS)
        self._marks = pa.array(
            np.bincount(values, 1 << blocks, _BLOCK_VALUES).astype(np.uint8)
        )

    def near(self, fingerprints: np.ndarray) -> set[tuple[int, int, int]]:
        """Return (position in `fingerprints`, position in the index, distance) for every pair within the radius."""
        values = fingerprints.view(np.uint16)
        flags = pc.take(self._marks, values, boundscheck=False).to_numpy()
        hits = np.flatnonzero(
            (flags.view(np.uint32) & self._OWN_MARKS).view(np.uint8) != 0
        )
        query_pos = hits // _BLOCKS
        block = hits & (_BLOCKS - 1)
        keys = self._key_numbers[values[hits] * np.int64(_BLOCKS) + block].astype(
            np.intp
        )
        sizes = self._sizes[keys]
        query_pos = np.repeat(query_pos, sizes)
        index_pos = self._members[concat_ranges(self._starts[keys], sizes)]
        distances = np.bitwise_count(fingerprints[query_pos] ^ self._prints[index_pos])
        matches = np.flatnonzero(distances <= self._radius)
        return set(
            zip(
                query_pos[matches].tolist(),
                index_pos[matches].tolist(),
                distances[matches].tolist(),
                strict=True,
            )
        )


# (window start word, window end word, item position in the search, similarity upper bound)
Candidate = tuple[int, int, int, float]


def _covered(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the distinct integers in the `[start, end)` ranges. Both starts and ends must be non-decreasing."""
    starts = np.maximum(starts, np.concatenate([[0], ends])[:-1])
    return concat_ranges(starts, ends - starts)


class ShingleSearch:
    """Finds every window that could meet the similarity threshold, given each item's shingle hashes and weights.

    An item's anchors are its highest-weight shingles, chosen so that the rest cannot reach the threshold alone.
    """

    def __init__(
        self,
        hashes: list[np.ndarray],
        weights: list[np.ndarray],
        unmatched_weight: float,
        config: MatchConfig,
    ):
        self._foreign = unmatched_weight
        self._matching = config
        self._items, anchors = [], []
        for item_hashes, item_weights in zip(hashes, weights, strict=True):
            unique_hashes, first_indices, counts = np.unique(
                item_hashes, return_index=True, return_counts=True
            )
            self._items.append(
                (
                    unique_hashes,
                    item_weights[first_indices],
                    item_weights.sum(),
                    len(item_hashes),
                )
            )
            weight_order = np.argsort(item_weights[first_indices], kind="stable")
            cumulative_share = (
                np.cumsum((item_weights[first_indices] * counts)[weight_order])
                / item_weights.sum()
            )
            anchors.append(
                unique_hashes[
                    weight_order[cumulative_share + _EPSILON >= config.min_similarity]
                ]
            )
        all_anchors = np.concatenate(anchors)
        self._anchors, sizes = np.unique(all_anchors, return_counts=True)
        self._starts = sizes_to_offsets(sizes)
        self._members = np.repeat(np.arange(len(anchors)), list(map(len, anchors)))[
            np.argsort(all_anchors)
        ]

    def candidates(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[Candidate]:
        by_anchor = defaultdict(list)
        by_item = defaultdict(list)
        for position, anchor in zip(
            *(hits.tolist() for hits in find_in_sorted(hashes, self._anchors)),
            strict=True,
        ):
            by_anchor[anchor].append(position)
        for anchor, positions in by_anchor.items():
            for item in self._members[
                self._starts[anchor] : self._starts[anchor + 1]
            ].tolist():
                by_item[item].append(positions)
        for item, positions in by_item.items():
            yield from self._around(
                np.sort(np.concatenate(positions)), item, words, hashes
            )

    def _around(
        self, anchors: np.ndarray, item: int, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[Candidate]:
        """Yield windows covering a position in `anchors` that meet the threshold if repeats are not penalized."""
        (item_hashes, weights, total_weight, size), overlap = (
            self._items[item],
            self._matching.shingle_words - 1,
        )
        starts = _covered(anchors - size + 1, anchors + 1)
        text_indices = words.text_of(starts)
        ends = np.minimum(starts + size, words.first[text_indices + 1] - overlap)
        # A text shorter than the item is treated as a single window.
        is_window = (ends - starts == size) | (
            (starts == words.first[text_indices]) & (ends > starts)
        )
        starts, ends = starts[is_window], ends[is_window]
        positions = _covered(starts, ends)
        hits, shingle_indices = find_in_sorted(hashes[positions], item_hashes)
        prefix_sums = np.concatenate([[0], np.cumsum(weights[shingle_indices])])
        low, high = np.searchsorted(positions[hits], [starts, ends])
        union = total_weight + self._foreign * ((ends - starts) - (high - low))
        upper_bounds = (
            np.minimum(prefix_sums[high] - prefix_sums[low], total_weight) / union
            + _EPSILON
        )
        for window in np.flatnonzero(upper_bounds >= self._matching.min_similarity):
            yield int(starts[window]), int(ends[window]) + overlap, item, float(
                upper_bounds[window]
            )


class SimHashSearch:
    """Finds windows within the Hamming radius of an item of the same size, given each item's shingle hashes."""

    def __init__(self, hashes: list[np.ndarray], config: MatchConfig):
        sizes = np.array(list(map(len, hashes)))
        self._items = {
            int(size): np.flatnonzero(sizes == size) for size in np.unique(sizes)
        }
        self._prints = np.array(list(map(simhash, hashes)))
        self._indexes = {}
        self._matching = config

    def candidates(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[Candidate]:
        overlap = self._matching.shingle_words - 1
        sizes = list(self._items)
        num_hashes = len(hashes)
        shingle_counts = np.diff(words.first) - overlap
        hashes = np.concatenate([hashes, np.zeros(max(sizes), np.uint64)])
        # A text shorter than the item is treated as a single window.
        short_texts = np.flatnonzero(
            (shingle_counts > 0) & (shingle_counts < max(sizes))
        )
        starts = words.first[short_texts]
        lengths = shingle_counts[short_texts]
        text_fingerprints = np.array(
            [simhash(hashes[i : i + n]) for i, n in zip(starts, lengths, strict=True)],
            np.uint64,
        )
        for offset in range(0, num_hashes, _WINDOW_BATCH_SIZE):
            batch_size = min(_WINDOW_BATCH_SIZE, num_hashes - offset)
            in_batch = (starts >= offset) & (starts < offset + batch_size)
            for size, fingerprints in zip(
                sizes,
                _window_simhashes(hashes[offset:], batch_size, sizes),
                strict=True,
            ):
                is_shorter = in_batch & (lengths < size)
                fingerprints[starts[is_shorter] - offset] = text_fingerprints[
                    is_shorter
                ]
                for position, index_pos, _ in self._index(size).near(fingerprints):
                    start = offset + position
                    text_idx = int(words.text_of(start))
                    end = start + min(size, shingle_counts[text_idx]) + overlap
                    if (
                        shingle_counts[text_idx] > 0
                        and end <= words.first[text_idx + 1]
                    ):
                        yield start, end, self._items[size][index_pos], 1.0

    def _index(self, size: int) -> BlockIndex:
        """Return the index for `size`, built lazily in the task because its tables are larger than the items."""
        if size not in self._indexes:
            self._indexes[size] = BlockIndex(
                self._prints[self._items[size]], self._matching
            )
        return self._indexes[size]


class ItemIndex:
    """Index of one benchmark chunk. `doc_freqs` counts how many of all `total` items contain each shared shingle."""

    def __init__(
        self,
        ids: list[int],
        texts: list[str],
        doc_freqs: dict[str, int],
        total: int,
        config: MatchConfig,
    ):
        self._ids = ids
        self._shared = doc_freqs
        self._total = total
        self._matching = config
        words = Terms(texts)
        self._words = [
            " ".join(words.spelled(*words.first[item : item + 2]))
            for item in range(len(texts))
        ]
        widths = np.minimum(np.diff(words.first), config.shingle_words)
        self._prints = np.zeros(len(texts), np.uint64)
        self._searches = {}
        for width in np.unique(widths).tolist():
            hashes, items = hash_windows(words.hashes, width), np.flatnonzero(
                widths == width
            )
            item_hashes = [
                hashes[words.first[item] : words.first[item + 1] - width + 1]
                for item in items
            ]
            self._prints[items] = list(map(simhash, item_hashes))
            self._searches[width] = items, self._search_for(
                items, item_hashes, replace(config, shingle_words=width)
            )

    def matches(self, texts: list[str]) -> list[list[tuple]]:
        """Return, per text, (item_id, similarity, distance, start, end) of each matched item's earliest best window."""
        words = Terms(texts)
        best_matches = [{} for _ in texts]
        best_ranks = {}
        similarities = {}
        for start, end, item, upper_bound, hashes in self._candidates(words):
            text_idx = words.text_of(start)
            best_rank = best_ranks.get(
                (text_idx, item), (self._matching.min_similarity, -math.inf)
            )
            if (upper_bound, -start) < best_rank:
                continue
            pair = item, tuple(words.spelled(start, end))
            if pair not in similarities:
                similarities[pair] = self._similarity(*pair)
            if (similarities[pair], -start) > best_rank:
                best_ranks[text_idx, item] = similarities[pair], -start
                distance = int(simhash(hashes) ^ self._prints[item]).bit_count()
                span = (
                    np.array([words.starts[start], words.ends[end - 1]])
                    - words.text_starts[text_idx]
                )
                best_matches[text_idx][item] = (
                    self._ids[item],
                    similarities[pair],
                    distance,
                    *span,
                )
        return [list(text_matches.values()) for text_matches in best_matches]

    def _candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, float, np.ndarray]]:
        """Yield each candidate with its shingle hashes, by descending upper bound within each shingle width."""
        for width, (items, search) in self._searches.items():
            hashes = hash_windows(words.hashes, width)
            for start, end, index_pos, upper_bound in sorted(
                search.candidates(words, hashes), key=lambda c: -c[3]
            ):
                yield start, end, items[index_pos], upper_bound, hashes[
                    start : end - width + 1
                ]

    def _search_for(
        self, items: Sequence[int], hashes: list[np.ndarray], config: MatchConfig
    ) -> ShingleSearch | SimHashSearch:
        if config.radius is not None:
            return SimHashSearch(hashes, config)
        weights = [
            np.array(
                list(map(self._weight, config.shingles(self._words[item].split())))
            )
            for item in items
        ]
        return ShingleSearch(hashes, weights, self._weight(None), config)

    def _weight(self, shingle: str | None) -> float:
        """Return the IDF weight of an item's shingle. Pass None for a shingle that is not in the item."""
        return math.log1p(self._total / self._shared.get(shingle, 1))

    def _similarity(self, item: int, window: Sequence[str]) -> float:
        """Return the weighted Jaccard similarity of the item's and the window's shingle multisets.

        A shingle in the item has weight log(1 + total items / items containing it), which down-weights shared
        templates. A shingle that is not in the item gets the maximum weight.
        """
        item_counts, window_counts = (
            Counter(self._matching.shingles(words))
            for words in (self._words[item].split(), window)
        )

        def sum_weights(shingles: Counter) -> float:
            return math.fsum(
                count * self._weight(shingle if shingle in item_counts else None)
                for shingle, count in shingles.items()
            )

        return round(
            sum_weights(item_counts & window_counts)
            / sum_weights(item_counts | window_counts),
            12,
        )


def _iter_item_indexes(
    benchmark: DataFrame, config: MatchConfig, portion_entries: int
) -> Iterator[ItemIndex]:
    def extract_shingles(texts: list[str]) -> list[list[str]]:
        words = Terms(texts)
        spans = zip(words.first, words.first[1:], strict=False)
        return [
            config.shingles(words.spelled(start, end)) if end > start else []
            for start, end in spans
        ]

    distinct_items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    items, total = materialize_counted(
        distinct_items.withColumn(
            "shingles", make_text_udf(extract_shingles, "array<string>")("text")
        ),
        F.size("shingles") > 0,
    )
    entries = F.size("shingles") + (
        _ITEM_ENTRIES if config.radius is None else _BLOCKS * len(config.block_ball())
    )
    # Sort items by size so that each chunk needs only a few distinct window sizes.
    sorted_items = ordered_groups(
        items.where(F.size("shingles") > 0).withColumns(
            {"entries": entries, "all": F.lit(True)}
        ),
        ["all"],
        ["entries", "item_id", "text"],
    )
    chunk_expr = F.expr(f"(so_far - entries) div {portion_entries}")
    items, (chunk_ids,) = materialize_observed(
        sorted_items.scan(so_far=running_sum("entries"))
        .rows()
        .withColumn("portion", chunk_expr),
        F.collect_set("portion"),
    )
    item_shingles = items.select(
        "portion", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    shared_shingles = item_shingles.groupBy("shingle").count().where("count > 1")
    for chunk_id in sorted(chunk_ids):
        ids, texts = zip(
            *items.where(F.col("portion") == chunk_id)
            .select("item_id", "text")
            .collect(),
            strict=True,
        )
        chunk_shingles = (
            item_shingles.where(F.col("portion") == chunk_id)
            .select("shingle")
            .distinct()
        )
        doc_freqs = dict(
            lookup_join(chunk_shingles, shared_shingles, ["shingle"], "inner").collect()
        )
        yield ItemIndex(list(ids), list(texts), doc_freqs, total, config)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    portion_entries: int = INDEX_CHUNK_ENTRIES,
) -> DataFrame:
    """Return (doc_id, item_id, similarity, distance, start, end) for each benchmark item found in each document.

    `documents` needs (doc_id, text) and `benchmark` needs (item_id, text); other columns are ignored. `start` and
    `end` are zero-based code point offsets of the most similar window, with ties going to the earliest. An item
    shorter than a shingle matches where all its words appear consecutively. Texts without words, including null and
    empty ones, never match on either side. Null ids are preserved. Duplicate items are deduplicated, while duplicate
    documents are each reported. Texts are never truncated, and the result is empty if either input is empty.
    """
    result = documents.limit(0).select(
        "doc_id", F.inline(F.lit(None).cast(_MATCHES_SCHEMA))
    )
    for index in _iter_item_indexes(benchmark, config, portion_entries):
        matches = documents.select(
            "doc_id",
            F.inline_outer(make_text_udf(index.matches, _MATCHES_SCHEMA)("text")),
        )
        result = result.unionByName(
            materialize(matches.where("similarity IS NOT NULL"))
        )
    return result


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    portion_entries: int = INDEX_CHUNK_ENTRIES,
) -> DataFrame:
    """Drop rows whose `text` matches a benchmark item (see `find_contamination`), preserving all columns."""
    for chunk_idx, index in enumerate(
        _iter_item_indexes(benchmark, config, portion_entries)
    ):
        # Materialize between chunks so that no task holds two index chunks in memory.
        documents = materialize(documents) if chunk_idx else documents
        documents = documents.where(
            F.size(make_text_udf(index.matches, _MATCHES_SCHEMA)("text")) == 0
        )
    return documents
