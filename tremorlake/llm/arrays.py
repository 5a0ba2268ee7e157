"""NumPy helpers that several operators use on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np

T = TypeVar("T")

# 2^64 divided by the golden ratio: an odd multiplier with good bit dispersion.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= np.uint64(GOLDEN_RATIO_64)
    return values ^ (values >> np.uint64(29))


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash for each row of equal-length integer columns."""
    hashes = np.zeros(1, np.uint64)
    for column in columns:
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(
            GOLDEN_RATIO_64
        ) + column.astype(np.uint64, copy=False)
    return mix64(hashes)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every sliding window of `width` values, indexed by start position."""
    num_windows = max(0, len(values) - width + 1)
    return hash_rows(values[offset : offset + num_windows] for offset in range(width))


class RollingHash:
    """Hashes any span of a sequence in constant time. Equal spans have the same hash regardless of position."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols), GOLDEN_RATIO_64, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(symbols) + 1, pow(GOLDEN_RATIO_64, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(np.multiply(powers, symbols, out=powers), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal consecutive values."""
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
    return starts, np.diff(starts, append=len(values))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative `values`. Small integers are sorted in linear time."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def find_in_sorted(
    values: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `values` in `sorted_keys` and return the indices of the matches in each array."""
    positions = np.searchsorted(sorted_keys, values)
    match_indices = (
        np.flatnonzero(sorted_keys.take(positions, mode="clip") == values)
        if len(sorted_keys)
        else positions[:0]
    )
    return match_indices, positions[match_indices]


def batch_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total size, excluding each slice's last item, is below `limit`."""
    starts, _ = runs(sizes_to_offsets(sizes)[:-1] // limit)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def batch_by_size(
    items: Iterable[T], limit: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Yield consecutive `items` in batches, flushing each as soon as its total size reaches `limit`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
