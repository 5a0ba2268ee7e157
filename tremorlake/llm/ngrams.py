"""Task-level operations of the n-gram language model, each on one text block or one table shard."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremorlake.llm.arrays import (
    RollingHash,
    stable_argsort,
    find_in_sorted,
    hash_rows,
    sizes_to_offsets,
    concat_ranges,
    runs,
)

# Counts up to this threshold are discounted; higher counts are left unchanged.
MAX_DISCOUNTED_COUNT = 5
CONTEXT_SUM_COLUMNS = ("count", "kept", "lower")

# Ids for start-of-text padding, out-of-vocabulary words, and the first regular token.
START, UNKNOWN, _FIRST_ID = 0, 1, 2
EMPTY_VOCABULARY = pa.schema(
    {"word": pa.string(), "count": pa.int64(), "id": pa.int64()}
).empty_table()
EMPTY_CONTEXTS = pa.schema({"lower": pa.float64()}).empty_table()


def word_columns(order: int) -> list[str]:
    return [f"w{position}" for position in range(order)]


def empty_ngram_table(order: int) -> pa.Table:
    return pa.schema(
        dict.fromkeys([*word_columns(order), "count"], pa.int64())
    ).empty_table()


def _ids(table: pa.Table, length: int) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in word_columns(length)]


def _sort_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode equal-length id columns as one integer key per row, preserving lexicographic order and equality."""
    columns = iter(columns)
    keys = next(columns).astype(np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= radix
        keys += column
    return keys


def _shared_sort_keys(*tables: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Compute `_sort_keys` for several lists of columns so that keys are comparable across them."""
    keys = _sort_keys(map(np.concatenate, zip(*tables, strict=True)))
    return np.split(
        keys, sizes_to_offsets([len(columns[0]) for columns in tables])[1:-1]
    )


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    return values.astype(
        np.int32 if values.max(initial=0) < 1 << 31 else np.int64, copy=False
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit `keys` and their original indices.

    Sorting values is several times faster than argsort, so each index is packed into its key's unused bits.
    Keys too wide for this mostly come from shards, in sorted runs that a stable sort only needs to merge.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - index_bits):
        indices = np.argsort(keys, kind="stable")
        return keys.take(indices), indices
    packed = keys << index_bits
    indices = np.arange(len(keys))
    packed |= indices
    packed.sort()
    np.bitwise_and(packed, (1 << index_bits) - 1, out=indices)
    packed >>= index_bits
    return packed, indices


def _bit_widths(columns: Sequence[np.ndarray]) -> list[int]:
    return [int(column.max(initial=0)).bit_length() for column in columns]


def _pack_keys(columns: Sequence[np.ndarray], widths: Sequence[int]) -> np.ndarray:
    keys = columns[0].astype(np.int64)
    for column, width in zip(columns[1:], widths[1:], strict=True):
        keys <<= width
        keys |= column
    return keys


def _unpack_keys(
    keys: np.ndarray, indices: np.ndarray, widths: Sequence[int]
) -> list[np.ndarray]:
    keys, columns = keys.take(indices), []
    for width in reversed(widths[1:]):
        columns.insert(0, keys & ((1 << width) - 1))
        keys >>= width
    return [keys, *columns]


def _unique_with_inverse(
    columns: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted unique rows of the id columns, and the inverse indices mapping each input row to them."""
    widths = _bit_widths(columns)
    if len(columns) > 2 or sum(widths) > 63:
        prefixes, prefix_inverse = _unique_with_inverse(columns[:-1])
        (prefix_idx, last_column), inverse = _unique_with_inverse(
            [prefix_inverse, columns[-1]]
        )
        return [*(column.take(prefix_idx) for column in prefixes), last_column], inverse
    keys, sort_idx = _sort_with_indices(_pack_keys(columns, widths))
    is_new = np.ones(len(keys), bool)
    inverse = np.empty(len(keys), np.int32)
    np.not_equal(keys[1:], keys[:-1], out=is_new[1:])
    inverse[sort_idx] = np.cumsum(is_new, dtype=np.int32) - 1
    return _unpack_keys(keys, np.flatnonzero(is_new), widths), inverse


def _unique_with_counts(
    columns: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted unique rows and their counts, which are much cheaper to compute than inverse indices."""
    widths = _bit_widths(columns)
    if sum(widths) > 63:
        unique_rows, inverse = _unique_with_inverse(columns)
        return unique_rows, _downcast_ints(np.bincount(inverse))
    keys = _pack_keys(columns, widths)
    keys.sort()
    starts, counts = runs(keys)
    return _unpack_keys(keys, starts, widths), _downcast_ints(counts)


def _scatter_by_index(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    """Scatter `values` into a new array at `indices`. Values that share an index must be equal."""
    result = np.empty(size, values.dtype)
    result[indices.astype(np.intp)] = values
    return result


def good_turing_discounts(types_by_count: Mapping[int, int]) -> np.ndarray:
    """Compute Katz discounts, indexed by count, from the number of distinct n-grams with each count.

    The last entry also applies to all higher counts. No discount is applied where the data is too sparse or
    irregular to yield one between 0 and 1.
    """
    discounts = np.ones(MAX_DISCOUNTED_COUNT + 2)
    cutoff = MAX_DISCOUNTED_COUNT + 1
    if types_by_count.get(1, 0) > cutoff * types_by_count.get(cutoff, 0):
        correction = cutoff * types_by_count.get(cutoff, 0) / types_by_count[1]
        for count in (count for count in range(1, cutoff) if types_by_count.get(count)):
            adjusted_count = (
                (count + 1) * types_by_count.get(count + 1, 0) / types_by_count[count]
            )
            discount = (adjusted_count / count - correction) / (1 - correction)
            discounts[count] = discount if 0 < discount < 1 else 1
    return discounts


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


def _denominator(
    count: np.ndarray | float, discounted_count: np.ndarray | float
) -> np.ndarray | float:
    """Return the context count, plus one if nothing was discounted, so mass is always reserved for unseen words."""
    return count + (count - discounted_count < 1e-6)


@dataclass(frozen=True)
class UnigramModel:
    """Converts word counts to probabilities. The mass reserved by `discounts` is assigned to the unknown word."""

    tokens: int
    types: int
    discounts: np.ndarray
    kept: float

    @classmethod
    def of(cls, types_by_count: Mapping[int, int], num_tokens: int) -> UnigramModel:
        discounts = good_turing_discounts(types_by_count)
        reserved = sum(
            (1 - discount) * count * types_by_count.get(count, 0)
            for count, discount in enumerate(discounts)
        )
        return cls(
            num_tokens, sum(types_by_count.values()), discounts, num_tokens - reserved
        )

    @property
    def total(self) -> float:
        return _denominator(self.tokens, self.kept)

    def mass(self, counts: np.ndarray) -> np.ndarray:
        """Return unnormalized probabilities; divide by `total` to normalize."""
        return np.where(
            counts > 0, _apply_discounts(counts, self.discounts), self.total - self.kept
        )

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.tokens + self.types + 1)


def encode(documents: pa.Table) -> tuple[pa.Table, pa.Table, pa.Table]:
    """Tokenize and dictionary-encode (doc_id, text) rows.

    Returns (doc_id, n_tokens), the (word, count) dictionary, and each token's `code`, its index in the dictionary.
    The end-of-text token is the empty string, produced by appending a space before splitting.
    """
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(documents["text"].combine_chunks()))
    tokens = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(texts, "", " "))
    )
    encoded = pc.dictionary_encode(tokens.flatten())
    return (
        pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_tokens": tokens.value_lengths().cast(pa.int64()),
            }
        ),
        pa.table(
            {
                "word": encoded.dictionary,
                "count": np.bincount(encoded.indices.to_numpy()),
            }
        ),
        pa.table({"code": encoded.indices}),
    )


def reindex_by_word_id(words: pa.Table, codes: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Reindex a block's dictionary by word id so that its n-grams are emitted sorted and compress much better."""
    (ids,), inverse = _unique_with_inverse([words["id"].to_numpy()])
    words = pa.table(
        {
            "id": _downcast_ints(ids),
            "count": _scatter_by_index(words["count"].to_numpy(), inverse, len(ids)),
        }
    )
    return words, pa.table({"code": inverse.take(codes["code"].to_numpy())})


def _to_word_ids(words: pa.Table, columns: Sequence[np.ndarray]) -> pa.Table:
    """Map block-local codes from `Block.columns` to global word ids."""
    ids = _downcast_ints(np.append(START, words["id"].to_numpy()))
    return pa.table(
        [ids.take(column) for column in columns], names=word_columns(len(columns))
    )


def _response_indices(
    ngrams: pa.Table, partitioner: NgramPartitioner, responses: pa.Table
) -> np.ndarray:
    """Return each n-gram's row index in `responses`. Relies on every `sender` responding in request order."""
    indices = np.empty(len(ngrams), np.int32)
    senders = responses["sender"].to_numpy()
    starts, sizes = runs(senders)
    by_sender = stable_argsort(senders[starts])
    indices[stable_argsort(partitioner.shards(ngrams).to_numpy())] = concat_ranges(
        starts[by_sender], sizes[by_sender]
    )
    return indices


@dataclass(frozen=True)
class Block:
    """A block of texts from `encode`, with `words` resolved to each word's `id` and training `count`."""

    texts: pa.Table
    words: pa.Table
    codes: np.ndarray

    def columns(self, order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each token as columns of 1-based codes, zero-padded at the start of a text."""
        columns = [self.codes + 1]
        while len(columns) < order:
            columns.insert(0, self._previous(columns[0]))
        return columns

    def ngrams(self, order: int) -> pa.Table:
        """Return the sorted distinct n-grams as word ids."""
        return _to_word_ids(self.words, _unique_with_counts(self.columns(order))[0])

    def counted_bigrams(self) -> pa.Table:
        """Return the sorted distinct bigrams with their `count`, and the last word's unigram count as `lower`."""
        columns, counts = _unique_with_counts(self.columns(2))
        bigrams = _to_word_ids(self.words, columns).append_column(
            "count", pa.array(counts)
        )
        return bigrams.append_column(
            "lower", pa.array(self.words["count"].to_numpy().take(columns[-1] - 1))
        )

    def counted_ngrams(
        self, partitioner: NgramPartitioner, responses: pa.Table
    ) -> pa.Table:
        """Count the n-grams of order `partitioner.order + 1`. `lower` is the backoff n-gram's count in `responses`."""
        columns, inverse = _unique_with_inverse(self.columns(partitioner.order))
        lower_ngrams = _to_word_ids(self.words, columns)
        ids = _ids(lower_ngrams, partitioner.order)
        lower_counts = (
            responses["count"]
            .to_numpy()
            .take(_response_indices(lower_ngrams, partitioner, responses))
        )
        # Represent each n-gram as two overlapping (n-1)-grams: its context and the suffix it backs off to.
        (context_idx, suffix_idx), counts = _unique_with_counts(
            [self._previous(inverse + 1), inverse]
        )
        ngrams = [
            *(np.insert(column, 0, START).take(context_idx) for column in ids),
            ids[-1].take(suffix_idx),
        ]
        return pa.table(
            [*ngrams, counts, lower_counts.take(suffix_idx)],
            [*word_columns(len(ngrams)), "count", "lower"],
        )

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one token, filling with zero at the start of each text."""
        values = np.roll(values, 1)
        values[sizes_to_offsets(self.texts["n_tokens"].to_numpy())[:-1]] = 0
        return values


class BackoffState(NamedTuple):
    """Scoring state of a block during Katz backoff, from the highest order down to unigrams.

    `texts` holds the running totals. `tokens` has a row for each token with no n-gram match yet: the row index of
    its `text`, the `Block.columns` of the next n-gram to look up, and the `lower` of the context it backs off from.
    """

    texts: pa.Table
    words: pa.Table
    tokens: pa.Table

    @classmethod
    def of(cls, block: Block, order: int, unigrams: UnigramModel) -> BackoffState:
        counts = block.words["count"].to_numpy()
        lengths = block.texts["n_tokens"].to_numpy()
        texts = block.texts
        codes = block.codes.astype(np.intp)
        for name, values in {
            "n_known": counts > 0,
            "add_one_score": np.log10(unigrams.add_one(counts)),
        }.items():
            texts = texts.append_column(
                name,
                pa.array(
                    np.add.reduceat(values.take(codes), sizes_to_offsets(lengths)[:-1])
                ),
            )
        text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
        tokens = pa.table(
            [text_idx, *block.columns(order), np.zeros(len(text_idx))],
            ["text", *word_columns(order), "lower"],
        )
        return cls(
            texts.append_column("score", pa.repeat(0.0, len(texts))),
            block.words,
            tokens,
        )

    def ngrams(self, order: int) -> pa.Table:
        """Return the sorted distinct n-grams to look up next, as word ids."""
        return _to_word_ids(
            self.words, _unique_with_counts(_ids(self.tokens, order))[0]
        )

    def backed_off(
        self, partitioner: NgramPartitioner, discounts: np.ndarray, responses: pa.Table
    ) -> BackoffState:
        """Update the scores from the lookup `responses` for `ngrams`, keeping only tokens whose n-gram is unseen."""
        columns, inverse = _unique_with_inverse(_ids(self.tokens, partitioner.order))
        indices = (
            _response_indices(_to_word_ids(self.words, columns), partitioner, responses)
            .take(inverse)
            .astype(np.intp)
        )
        count, total, reserved, lower_sums = (
            responses[name].to_numpy() for name in ("count", "total", "freed", "lower")
        )
        texts = self._with_factors(
            (_apply_discounts(count, discounts) + reserved).take(indices),
            total.take(indices),
        )
        unseen = np.flatnonzero((count == 0).take(indices))
        tokens = self.tokens.drop_columns(["w0", "lower"]).rename_columns(
            ["text", *word_columns(partitioner.order - 1)]
        )
        return BackoffState(
            texts,
            self.words,
            tokens.take(unseen).append_column(
                "lower", pa.array(lower_sums[indices[unseen]])
            ),
        )

    def finished(self, unigrams: UnigramModel) -> pa.Table:
        """Return `texts` with final scores. Call once the remaining tokens have backed off to unigrams."""
        counts = self.words["count"].to_numpy()[self.tokens["w0"].to_numpy() - 1]
        return self._with_factors(unigrams.mass(counts), unigrams.total)

    def _with_factors(self, mass: np.ndarray, total: np.ndarray | float) -> pa.Table:
        """Add each token's log10 probability factor to the score of its text.

        `mass` is normalized by `total`, excluding the mass of the words seen in the higher-order context.
        """
        log_factors = np.log10(mass / (total - self.tokens["lower"].to_numpy()))
        scores = self.texts["score"].to_numpy() + np.bincount(
            self.tokens["text"].to_numpy(), log_factors, len(self.texts)
        )
        return self.texts.drop_columns("score").append_column("score", pa.array(scores))


@dataclass(frozen=True)
class NgramPartitioner:
    """Hash-partitions n-grams by context, salting frequent contexts across `spreads` consecutive shards."""

    order: int
    shard_count: int
    common: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(
        cls,
        order: int,
        num_shards: int,
        count_per_salt: int,
        num_texts: int,
        hot_contexts: Iterable[Sequence[int]],
    ) -> NgramPartitioner:
        """Build from each hot context's word ids and count. The start-of-text context is added with `num_texts`."""
        *ids, counts = np.array(
            [*hot_contexts, [*[START] * (order - 1), num_texts]], np.int64
        ).T
        hashes = hash_rows(ids)
        by_hash = np.argsort(hashes)
        return cls(
            order,
            num_shards,
            hashes[by_hash],
            np.minimum(counts // count_per_salt + 1, num_shards)[by_hash],
        )

    def spread_rows(self, contexts: pa.Table) -> np.ndarray:
        """Return the indices of rows whose context is salted across multiple shards."""
        return self._spread(self._hashes(contexts))[0]

    def shards(self, ngrams: pa.Table) -> pa.Array:
        hashes = self._hashes(ngrams)
        shard_ids, (salted_idx, num_salts) = _scale_hashes(
            hashes, self.shard_count
        ), self._spread(hashes)
        salts = _scale_hashes(
            hash_rows([ngrams.column(self.order - 1).to_numpy()[salted_idx]]), num_salts
        )
        shard_ids[salted_idx] = (shard_ids[salted_idx] + salts) % self.shard_count
        return pa.array(shard_ids)

    def _hashes(self, table: pa.Table) -> np.ndarray:
        return hash_rows(_ids(table, self.order - 1))

    def _spread(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and shard counts of salted contexts. The low hash bits prefilter most other rows."""
        prefilter = np.zeros(1 << 16, bool)
        prefilter[self.common.astype(np.uint16)] = True
        candidates = np.flatnonzero(prefilter.take(hashes.astype(np.uint16)))
        candidate_idx, match_idx = find_in_sorted(hashes[candidates], self.common)
        num_salts = self.spreads[match_idx]
        return candidates[candidate_idx[num_salts > 1]], num_salts[num_salts > 1]


def _scale_hashes(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map hashes uniformly to the range [0, `num_buckets`)."""
    scaled = hashes >> np.uint64(32)
    scaled *= np.asarray(num_buckets, np.uint64)
    scaled >>= np.uint64(32)
    return scaled.astype(np.int32)


def word_shards(words: pa.ChunkedArray, num_shards: int) -> pa.Array:
    words = words.combine_chunks()
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1)
    hashes = RollingHash(np.frombuffer(data, np.uint8, offsets[-1]))(
        offsets[:-1], offsets[1:]
    )
    return pa.array((hashes % np.uint64(num_shards)).astype(np.int32))


def merge_word_counts(
    block_counts: pa.Table, shard_id: int, num_shards: int
) -> tuple[pa.Table, np.ndarray]:
    """Aggregate per-block (word, count) rows into (word, count, id), and return each input row's inverse index.

    Ids are unique across shards. Frequent words get small ids, which compress well.
    """
    encoded = pc.dictionary_encode(block_counts["word"].combine_chunks())
    inverse = encoded.indices.to_numpy()
    ids = np.empty(len(encoded.dictionary), np.int64)
    counts = np.bincount(inverse, block_counts["count"].to_numpy()).astype(np.int64)
    words = pa.table({"word": encoded.dictionary, "count": counts})
    sort_idx = pc.sort_indices(
        words, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    ids[sort_idx] = _FIRST_ID + shard_id + num_shards * np.arange(len(words))
    return words.append_column("id", pa.array(ids)), inverse


def tally(counts: np.ndarray) -> pa.Table:
    """Build a (count, types, tokens) histogram, with one overflow bucket for counts that Good-Turing doesn't use."""
    types = np.bincount(
        np.minimum(counts, MAX_DISCOUNTED_COUNT + 2), minlength=MAX_DISCOUNTED_COUNT + 3
    )
    tokens = types * np.arange(len(types))
    tokens[-1] += counts.sum(dtype=np.int64) - tokens.sum()
    return pa.table({"count": np.arange(len(types)), "types": types, "tokens": tokens})


def merge_ngram_counts(
    block_counts: pa.Table, order: int, lower_discounts: np.ndarray
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Aggregate per-block `counted_ngrams` into sorted n-gram counts, a `lower` table, and inverse indices.

    `lower` has one row per context: the sum of the discounted lower-order counts of the words seen in that context.
    """
    ids, inverse = _unique_with_inverse(_ids(block_counts, order))
    counts, (starts, _) = np.bincount(inverse, block_counts["count"].to_numpy()), runs(
        _sort_keys(ids[:-1])
    )
    lower_sums = np.add.reduceat(
        _apply_discounts(
            _scatter_by_index(block_counts["lower"].to_numpy(), inverse, len(counts)),
            lower_discounts,
        ),
        starts,
    )
    ngrams = pa.table(
        [_downcast_ints(column) for column in (*ids, counts)],
        [*word_columns(order), "count"],
    )
    return ngrams, pa.table({"lower": lower_sums}), inverse


def filter_salted_contexts(
    ngrams: pa.Table, lower_sums: pa.Table, partitioner: NgramPartitioner
) -> tuple[pa.Table, pa.Table]:
    """Filter the tables from `merge_ngram_counts` to contexts that are salted across multiple shards."""
    starts, sizes = runs(_sort_keys(_ids(ngrams, partitioner.order - 1)))
    salted_idx = partitioner.spread_rows(
        ngrams.select(word_columns(partitioner.order - 1)).take(starts)
    )
    return ngrams.take(
        concat_ranges(starts[salted_idx], sizes[salted_idx])
    ), lower_sums.take(salted_idx)


def _sums(
    ngrams: pa.Table, lower_sums: pa.Table, starts: np.ndarray, discounts: np.ndarray
) -> list[np.ndarray]:
    counts = ngrams["count"].to_numpy().astype(np.int64)
    sums = [
        np.add.reduceat(values, starts)
        for values in (counts, _apply_discounts(counts, discounts))
    ]
    return [*sums, lower_sums["lower"].to_numpy()]


def context_sums(
    ngrams: pa.Table, lower_sums: pa.Table, order: int, discounts: np.ndarray
) -> pa.Table:
    """Compute `CONTEXT_SUM_COLUMNS` per context from `merge_ngram_counts` output. `kept` sums discounted counts."""
    ids = _ids(ngrams, order - 1)
    starts, _ = runs(_sort_keys(ids))
    contexts = [column[starts].astype(np.int64) for column in ids]
    return pa.table(
        [*contexts, *_sums(ngrams, lower_sums, starts, discounts)],
        [*word_columns(order - 1), *CONTEXT_SUM_COLUMNS],
    )


def look_up_words(
    vocabulary: pa.Table, words: pa.ChunkedArray
) -> dict[str, pa.ChunkedArray]:
    matches = vocabulary.select(["id", "count"]).take(
        pc.index_in(words, vocabulary["word"])
    )
    return {
        "id": matches["id"].fill_null(UNKNOWN),
        "count": matches["count"].fill_null(0),
    }


def look_up_ngrams(
    ngrams: pa.Table,
    lower_sums: pa.Table,
    salted_sums: pa.Table,
    queries: pa.Table,
    order: int,
    discounts: np.ndarray,
) -> dict[str, np.ndarray]:
    """Return each queried n-gram's `count` and context `total`, plus the context's `freed` and `lower` if unseen.

    `ngrams` and `lower_sums` come from `merge_ngram_counts`. `salted_sums` holds the `context_sums` of the salted
    contexts, aggregated across shards and sorted by context.
    """
    starts, counts, context_idx = _locate_ngrams(ngrams, salted_sums, queries, order)
    local_sums = zip(
        _sums(ngrams, lower_sums, starts, discounts), CONTEXT_SUM_COLUMNS, strict=True
    )
    context_counts, discounted, lower_mass = (
        np.concatenate([sums, salted_sums[name].to_numpy(), [0]])
        for sums, name in local_sums
    )
    total = _downcast_ints(_denominator(context_counts, discounted)).take(context_idx)
    unseen = np.flatnonzero(counts == 0)
    backoff = {"freed": np.zeros(len(queries)), "lower": np.zeros(len(queries))}
    backoff["freed"][unseen] = total[unseen] - discounted[context_idx[unseen]]
    backoff["lower"][unseen] = lower_mass[context_idx[unseen]]
    return {"count": counts, "total": total, **backoff}


def _locate_ngrams(
    ngrams: pa.Table, salted_sums: pa.Table, queries: pa.Table, order: int
) -> tuple[np.ndarray, ...]:
    """Return each context's start offset in `ngrams`, and each queried n-gram's count and context index.

    Indices cover the contexts in `ngrams`, then those in `salted_sums`, then one sentinel for all unseen contexts.
    """
    local_keys, salted_keys, query_keys = _shared_sort_keys(
        *(_ids(table, order - 1) for table in (ngrams, salted_sums, queries))
    )
    # Sorting the queries improves CPU cache locality, which makes the search many times faster.
    (starts, sizes), (query_keys, sort_idx) = runs(local_keys), _sort_with_indices(
        query_keys
    )
    sorted_context_idx, (query_idx, match_idx) = np.full(
        len(queries), len(starts) + len(salted_sums), np.int32
    ), find_in_sorted(query_keys, local_keys[starts])
    sorted_context_idx[query_idx] = match_idx
    local_ngram_keys, query_ngram_keys = _shared_sort_keys(
        [
            np.repeat(np.arange(len(starts), dtype=np.int32), sizes),
            _ids(ngrams, order)[-1],
        ],
        [sorted_context_idx, _ids(queries, order)[-1].take(sort_idx)],
    )
    local_counts, (query_idx, match_idx) = ngrams["count"].to_numpy(), find_in_sorted(
        query_ngram_keys, local_ngram_keys
    )
    counts = np.zeros(len(queries), local_counts.dtype)
    context_idx = np.empty_like(sorted_context_idx)
    counts[sort_idx[query_idx]] = local_counts[match_idx]
    query_idx, match_idx = find_in_sorted(query_keys, salted_keys)
    sorted_context_idx[query_idx] = len(starts) + match_idx
    context_idx[sort_idx] = sorted_context_idx
    return starts, counts, context_idx
