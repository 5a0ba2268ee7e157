"""Task-level suffix array operations for substring deduplication: sampling, sorting, scanning and merging.

The suffix arrays are sparse. Each window of `match_bytes` bytes selects a suffix that starts within its first
`stride` bytes, based only on its own content (mod-sampling; Groot Koerkamp and Pibiri, 2024). Equal windows
therefore select suffixes with the same *seed*, the prefix guaranteed to lie within the window, and these are
adjacent in a suffix array. Each suffix stores the bytes of its windows, so matches are verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tremorlake.llm.arrays import (
    GOLDEN_RATIO_64,
    find_in_sorted,
    hash_rows,
    sizes_to_offsets,
    concat_ranges,
    runs,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that NumPy can sort."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def hash_bytes(rows: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each row of a byte matrix."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    return (hash_rows(padded.view(np.uint64).T) >> np.uint64(1)).view(np.int64)


def _later_duplicate_indices(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of keys that also occur in a document with a smaller id."""
    order = np.argsort(keys, kind="stable")
    starts, sizes = runs(keys[order])
    doc_ids = doc_ids[order]
    return order[doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)]


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes, as NumPy records, that together cover every window of `match_bytes` bytes.

    `context` holds the document's bytes from `start` onwards, zeroed outside the suffix's windows.
    Bit i of `windows` marks the window at `start + i`. Periodic text is run-length encoded: one record
    represents `times` identical records spaced `period` bytes apart.
    """

    match_bytes: int

    @property
    def stride(self) -> int:
        return max(1, min(31, (self.match_bytes - 4) // 2))

    @property
    def width(self) -> int:
        return self.match_bytes + self.stride - 1

    @property
    def record(self) -> np.dtype:
        int_fields = [
            ("doc_id", "i8"),
            ("start", "i4"),
            ("windows", "i4"),
            ("times", "i4"),
            ("period", "i4"),
        ]
        return np.dtype([*int_fields, ("context", "u1", (self.width,))])

    def sample(self, chunks: Sequence[tuple[int, int, bytes]]) -> np.ndarray:
        """Sample suffixes from (doc_id, offset, bytes) chunks. Each chunk must be at least one window long."""
        doc_ids, chunk_offsets, texts = zip(*chunks, strict=True)
        padding = bytes(self.width + 8)
        sizes = np.array([len(text) for text in texts])
        data = np.frombuffer(b"".join([padding, *texts, padding]), np.uint8)
        bounds = sizes_to_offsets(sizes) + len(padding)
        selected = self._elect(data)
        selected[: bounds[0]] = selected[bounds[-1] :] = -1
        selected[
            concat_ranges(
                bounds[1:] - self.match_bytes + 1,
                np.full(len(sizes), self.match_bytes - 1),
            )
        ] = -1
        run_starts, counts = runs(selected)
        run_starts, counts = (
            run_starts[selected[run_starts] >= 0],
            counts[selected[run_starts] >= 0],
        )
        starts = selected[run_starts] - (self.stride - 1)
        chunk_idx = np.searchsorted(bounds, run_starts, side="right") - 1

        suffixes = np.empty(len(starts), self.record)
        suffixes["doc_id"] = np.array(doc_ids)[chunk_idx]
        suffixes["start"] = starts + (np.array(chunk_offsets) - bounds[:-1])[chunk_idx]
        suffixes["period"] = counts
        self._set_windows(
            suffixes,
            sliding_window_view(data, self.width)[starts],
            run_starts - starts,
            counts,
        )
        contexts = _as_byte_strings(suffixes["context"])
        windows = suffixes["windows"]
        differs = (
            (contexts[1:] != contexts[:-1])
            | (windows[1:] != windows[:-1])
            | (chunk_idx[1:] != chunk_idx[:-1])
        )
        group_starts = np.flatnonzero(np.concatenate([[True], differs]))
        suffixes = suffixes.take(group_starts)
        suffixes["times"] = np.diff(group_starts, append=len(starts))
        return suffixes

    def _elect(self, data: np.ndarray) -> np.ndarray:
        """Select a position per window: the minimizer of its first `2 * stride` k-mers, offset modulo the stride."""
        num_kmers = min(2 * self.stride, self.match_bytes)
        unused_bits = 64 - 8 * min(8, self.match_bytes + 1 - num_kmers)
        hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) & np.uint64(
            (1 << 64) - 1 >> unused_bits
        )
        positions = np.arange(len(hashes), dtype=np.int32)
        hashes = hashes * np.uint64(GOLDEN_RATIO_64) & ~_POSITION_MASK | positions.view(
            np.uint32
        )
        covered = 1
        while covered < num_kmers:
            step = min(covered, num_kmers - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        min_pos = hashes.astype(np.int32)
        return min_pos - np.int32(self.stride) * (
            min_pos - positions[: len(min_pos)] >= self.stride
        )

    def _set_windows(
        self,
        suffixes: np.ndarray,
        context: np.ndarray,
        offset: np.ndarray,
        count: np.ndarray,
    ) -> None:
        tail_masks = np.triu(np.full((self.width + 1, self.width), 255, np.uint8))
        mask = tail_masks.take(offset, axis=0) ^ tail_masks.take(
            offset + count + self.match_bytes - 1, axis=0
        )
        suffixes["context"] = context & mask
        suffixes["windows"] = ((1 << count) - 1) << offset

    def single_windows(self, suffixes: np.ndarray) -> np.ndarray:
        """Explode `suffixes` into one record per window. Equal windows get equal contexts."""
        rows, offsets = np.nonzero(
            suffixes["windows"][:, None] >> np.arange(self.stride) & 1
        )
        exploded = suffixes.take(rows)
        self._set_windows(exploded, exploded["context"], offsets, np.ones_like(offsets))
        return exploded

    def seeds(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes["context"][:, self.stride - 1 : self.match_bytes]

    def whole_copies(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the indices of suffixes that occur with identical windows in an earlier document."""
        windows = (
            np.ascontiguousarray(suffixes["windows"]).view(np.uint8).reshape(-1, 4)
        )
        return _later_duplicate_indices(
            self._seed_first(suffixes["context"], 0, self.width, windows),
            suffixes["doc_id"],
        )

    def copied_windows(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a bitmask per suffix of the windows that also occur in an earlier document within `suffixes`."""
        dup_bits = np.zeros(len(suffixes), np.int32)
        exact_dups = self.whole_copies(suffixes)
        dup_bits[exact_dups] = suffixes["windows"][exact_dups]
        remaining = np.flatnonzero(dup_bits == 0)
        seeds = _as_byte_strings(self.seeds(suffixes)[remaining])
        order = np.argsort(seeds, kind="stable")
        _, sizes = runs(seeds[order])
        remaining = remaining[order[np.repeat(sizes > 1, sizes)]]
        candidates = suffixes.take(remaining)
        for bit in range(self.stride):
            rows = np.flatnonzero(candidates["windows"] >> bit & 1)
            windows = self._seed_first(
                candidates["context"][rows], bit, bit + self.match_bytes
            )
            dup_bits[
                remaining[
                    rows[_later_duplicate_indices(windows, candidates["doc_id"][rows])]
                ]
            ] |= (1 << bit)
        return dup_bits

    def _seed_first(
        self, context: np.ndarray, start: int, end: int, *extra: np.ndarray
    ) -> np.ndarray:
        """Build sort keys from a slice of `context`, seed first, so rows in suffix order are nearly sorted."""
        return _as_byte_strings(
            np.hstack(
                [
                    context[:, self.stride - 1 : end],
                    context[:, start : self.stride - 1],
                    *extra,
                ]
            )
        )

    def spans(self, suffixes: np.ndarray, dup_bits: np.ndarray) -> pa.Table:
        """Return the (doc_id, start, end) byte ranges of the windows set in `dup_bits`, with overlaps merged."""
        bits = dup_bits[:, None] >> np.arange(self.stride, dtype=np.int32) & 1 != 0
        rows, edges = np.nonzero(np.diff(bits, axis=1, prepend=False, append=False))
        matches = suffixes.take(rows[0::2])
        first = edges[0::2]
        last = edges[1::2] - 1
        # A period is shorter than a window, so the windows of a periodic record leave no gaps.
        extent = (matches["times"] - 1) * matches["period"] + self.match_bytes
        return merge_spans(
            matches["doc_id"],
            matches["start"] + first,
            matches["start"] + last + extent,
        )

    def to_table(self, suffixes: np.ndarray) -> pa.Table:
        buffers = [None, pa.py_buffer(np.ascontiguousarray(suffixes["context"]))]
        context = pa.Array.from_buffers(pa.binary(self.width), len(suffixes), buffers)
        return pa.table(
            {
                name: context if name == "context" else suffixes[name]
                for name in self.record.names
            }
        )

    def from_table(self, table: pa.Table) -> np.ndarray:
        suffixes = np.empty(len(table), self.record)
        for name in self.record.names[:-1]:
            suffixes[name] = table[name].to_numpy()
        if len(table):
            data = table["context"].combine_chunks().buffers()[1]
            suffixes["context"] = np.frombuffer(
                data, np.uint8, len(table) * self.width
            ).reshape(-1, self.width)
        return suffixes


def merge_spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Merge overlapping or adjacent ranges within each document into sorted (doc_id, start, end) rows."""
    unique_ids, doc_idx = np.unique(doc_ids, return_inverse=True)
    starts = np.sort((doc_idx << 32) + starts)
    ends = np.sort((doc_idx << 32) + ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    return pa.table(
        {
            "doc_id": unique_ids[starts >> 32],
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


@dataclass
class SuffixArray:
    """Suffixes sorted by seed. `changed` is a dirty flag, set when the persisted copy is stale."""

    suffixes: np.ndarray
    seeds: np.ndarray
    changed: bool = True

    @classmethod
    def of(cls, sampler: SuffixSampler, suffixes: np.ndarray) -> SuffixArray:
        """Sort suffixes by seed, dropping those with no windows left. Presorted runs merge in linear time."""
        seeds = _as_byte_strings(sampler.seeds(suffixes))
        order = np.argsort(seeds, kind="stable")
        order = order[suffixes["windows"][order] != 0]
        return cls(suffixes.take(order), seeds[order])

    @property
    def size_class(self) -> int:
        return len(self.suffixes).bit_length()

    def sharing_seeds(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up sorted, distinct `seeds`; return which were found and the indices of the matching suffixes."""
        found, starts = find_in_sorted(seeds, self.seeds)
        return found, concat_ranges(
            starts, np.searchsorted(self.seeds, seeds[found], side="right") - starts
        )


@dataclass
class TieredSuffixArray:
    """Suffix arrays of geometrically growing sizes, at most one per power of two (Bentley and Saxe, 1980).

    A window's bit is cleared once it is found to be a duplicate, so each duplicate is reported once and
    the levels grow only with the amount of distinct text.
    """

    sampling: SuffixSampler
    levels: dict[int, SuffixArray] = field(default_factory=dict)

    def add(self, suffixes: np.ndarray) -> pa.Table:
        """Insert a batch and return the newly detected duplicate spans, in this batch or earlier ones."""
        batch = SuffixArray.of(self.sampling, suffixes)
        matches = list(self._merge_scan(batch))
        candidates = np.concatenate(
            [array.suffixes.take(rows) for array, rows in matches]
        )
        dup_bits = self.sampling.copied_windows(candidates)
        for (array, rows), start in zip(
            matches, sizes_to_offsets([len(rows) for _, rows in matches]), strict=False
        ):
            bits_to_clear = dup_bits[start : start + len(rows)]
            array.suffixes["windows"][rows] &= ~bits_to_clear
            array.changed |= bool(bits_to_clear.any())
        self._insert(SuffixArray.of(self.sampling, batch.suffixes))
        return self.sampling.spans(
            candidates.compress(dup_bits != 0), dup_bits[dup_bits != 0]
        )

    def _merge_scan(
        self, batch: SuffixArray
    ) -> Iterator[tuple[SuffixArray, np.ndarray]]:
        """Yield each level, then the batch, with the indices of suffixes sharing a seed with another in the batch."""
        starts, sizes = runs(batch.seeds)
        seeds, is_shared = batch.seeds[starts], sizes > 1
        for level in self.levels.values():
            found, rows = level.sharing_seeds(seeds)
            is_shared[found] = True
            yield level, rows
        yield batch, concat_ranges(starts[is_shared], sizes[is_shared])

    def _insert(self, array: SuffixArray) -> None:
        while array.size_class in self.levels:
            combined = np.concatenate(
                [self.levels.pop(array.size_class).suffixes, array.suffixes]
            )
            array = SuffixArray.of(self.sampling, combined)
        self.levels[array.size_class] = array
