"""Task-level text processing: size-bounded batching and vectorised word tokenization."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tremorlake.llm.arrays import RollingHash, sizes_to_offsets, batch_slices

# Small enough for a slice's arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18


def text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield (row slice, texts) batches of about `target_bytes`. Texts are never split; nulls become empty strings."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    for rows in batch_slices(pc.binary_length(encoded).to_numpy() + 1, target_bytes):
        yield rows, [
            text.decode(errors="replace") for text in encoded[rows].to_pylist()
        ]


def make_text_udf(
    func: Callable[[list[str]], Iterable], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps a list of texts to one `return_type` value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value for _, batch in text_slices(texts) for value in func(batch)],
            arrow_type,
        )

    return F.arrow_udf(apply_in_batches, return_type)


def _fold_code_point(code_point: int) -> int:
    """Return the lowercase code point of a letter, mark or digit, or 0 for any other character."""
    character = chr(code_point)
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


class TokenizedTexts:
    """A batch of texts tokenized into case-insensitive words: runs of letters, marks and digits.

    The texts are concatenated, each followed by a newline. `starts`, `ends` and `text_starts` are code point
    offsets into the result. The words of text `i` have indices in the range `[first[i], first[i + 1])`.
    """

    def __init__(self, texts: Sequence[str]):
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        fold_table = np.bincount(self.points).astype(np.uint32)
        present = np.flatnonzero(fold_table)
        fold_table[present] = [_fold_code_point(code_point) for code_point in present]
        self._letters = fold_table.take(self.points)
        boundaries = np.flatnonzero(np.diff(self._letters != 0, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.hash_spans = RollingHash(self._letters)
        self.hashes = self.hash_spans(self.starts, self.ends)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_idx, side="right") - 1

    def spelled(self, start: int, end: int) -> list[str]:
        """Return the lowercase words in the index range `[start, end)`, which must not be empty."""
        letters = self._letters[self.starts[start] : self.ends[end - 1]]
        return letters.tobytes().decode("utf-32-le").replace("\0", " ").split()
