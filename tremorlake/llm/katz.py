"""A distributed n-gram language model with Katz backoff (Katz, 1987), fitted and applied without a central table.

An n-gram seen r times has probability d(r) * r / (count of its context), where d is the Good-Turing discount.
The discounted probability mass is redistributed to words unseen in that context, in proportion to their
lower-order probability. The context's backoff weight normalizes the total to exactly one. No n-grams are pruned.

Every table, including the vocabulary, is sharded and stored. Texts are split into blocks. Each block looks up its
distinct highest-order n-grams in the shards, and lower-order ones only for tokens that need to back off.
N-grams are sharded by context. To limit skew, very frequent contexts are salted across several shards by the
n-gram's last word. Only the sums of these contexts, which are bounded in number, are collected to the driver.

N-grams are stored and shuffled with counts, which take a fraction of the space of probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tremorlake.llm import ngrams
from tremorlake.llm.arrays import batch_by_size, batch_slices
from tremorlake.llm.ngrams import (
    Block,
    NgramPartitioner,
    BackoffState,
    UnigramModel,
    word_columns,
)
from tremorlake.llm.parcels import (
    FAN_OUT,
    ArrowShardRouter,
    Parcel,
    map_shards,
    deliver,
    map_parcels,
    filter_by_kind,
    store,
    to_parcels,
    to_rows,
)
from tremorlake.scratch import new_scratch_path, temporary_scratch

ORDER = 3
# Bytes of input text per block, and therefore per shard. A task needs about twenty times this much memory.
BLOCK_BYTES = 8 << 20
MAX_SALTED_CONTEXTS = 1 << 18

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, add_one_score double, score double"
)


@dataclass(frozen=True)
class NgramLevel:
    """The stored tables for one n-gram order (2 or higher), and the sums of contexts salted across shards."""

    shards: DataFrame
    placement: NgramPartitioner
    discounts: np.ndarray
    spread_contexts: pa.Table


@dataclass(frozen=True)
class KatzModel:
    """A model fitted by `fit_katz`.

    Texts are split on ASCII whitespace, with A to Z lowercased, and terminated by an end-of-text token.
    """

    route: ArrowShardRouter
    vocabulary: DataFrame
    unigrams: UnigramModel
    levels: tuple[NgramLevel, ...]
    block_bytes: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, add_one_score, score) for each (doc_id, text) row.

        `score` is the log10 probability of the whole text, with all out-of-vocabulary words mapped to one unknown
        token. `add_one_score` is the same measure under an add-one smoothed unigram baseline. A null or empty text
        has only the end-of-text token. Null and duplicate ids are preserved, an empty input returns no rows, and
        other columns are ignored.
        """
        unigrams = self.unigrams
        path = new_scratch_path(documents.sparkSession, "scores")
        with temporary_scratch():
            blocks, _ = self._scored_above(1, documents)
            if not self.levels:
                blocks = map_parcels(
                    blocks,
                    lambda block: [
                        _pack_scores(
                            block.shard,
                            _load_scoring_state(block, 1, unigrams),
                            unigrams,
                        )
                    ],
                )
            return to_rows(store(blocks, path), "scores", _SCORES_SCHEMA)

    def _scored_above(
        self, order: int, documents: DataFrame
    ) -> tuple[DataFrame, ArrowShardRouter]:
        """Return the blocks after scoring all n-gram orders above `order`, along with their router."""
        if order > len(self.levels):
            raw_blocks, block_router = _blocks(
                documents, self.block_bytes, self.route.fan_out
            )
            return (
                _with_word_ids(
                    raw_blocks, self._word_ids(raw_blocks, block_router), block_router
                ),
                block_router,
            )
        path = new_scratch_path(documents.sparkSession, "blocks")
        with temporary_scratch():
            blocks, block_router = self._scored_above(order + 1, documents)
            blocks = store(blocks, path)
        return (
            self._backed_off(blocks, block_router, self.levels[order - 1]),
            block_router,
        )

    def _word_ids(self, blocks: DataFrame, block_router: ArrowShardRouter) -> DataFrame:
        """Look up the id and training count of each block's words, and partition the results by block."""
        router = self.route

        def look_up_word_ids(shard: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
            vocabulary = ngrams.EMPTY_VOCABULARY
            for kind, group in groupby(parcels, lambda parcel: parcel.kind):
                if kind == "vocabulary":
                    vocabulary = next(group).open()
                    continue
                for requests in router.pooled(group):
                    yield from block_router.deal(
                        "ids",
                        _build_reply(
                            requests,
                            **ngrams.look_up_words(vocabulary, requests["word"]),
                        ),
                    )

        return map_shards(
            router,
            [self.vocabulary, _shuffle_words(blocks, router, ["word"])],
            look_up_word_ids,
        )

    def _backed_off(
        self, blocks: DataFrame, block_router: ArrowShardRouter, level: NgramLevel
    ) -> DataFrame:
        """Look up each block's distinct n-grams in `level`; return the updated blocks, or final scores for bigrams."""
        router = self.route
        partitioner = level.placement
        discounts = level.discounts
        salted_sums = level.spread_contexts
        order, unigrams = partitioner.order, self.unigrams

        def build_requests(block: Parcel) -> Iterator[Parcel]:
            ngram_table = (
                _decode_block(block)
                if block.kind == "block"
                else _load_scoring_state(block, order, unigrams)
            ).ngrams(order)
            return router.deal(
                "asked", _with_shard(ngram_table, partitioner), block=block.shard
            )

        def handle_requests(shard: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
            model = None
            for kind, group in groupby(parcels, lambda parcel: parcel.kind):
                if kind == "model":
                    model = next(group)
                    continue
                tables = (
                    (model.open(0), model.open(1))
                    if model
                    else (ngrams.empty_ngram_table(order), ngrams.EMPTY_CONTEXTS)
                )
                for requests in router.pooled(group):
                    results = ngrams.look_up_ngrams(
                        *tables, salted_sums, requests, order, discounts
                    )
                    yield from _ordered_replies(
                        block_router, "answers", shard, requests, **results
                    )

        def apply_backoff(block_id: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
            state = _load_scoring_state(next(parcels), order, unigrams)
            if len(state.tokens):
                state = state.backed_off(
                    partitioner, discounts, block_router.stacked(parcels)
                )
            yield (
                Parcel.of(block_id, "scoring", *state)
                if order > 2
                else _pack_scores(block_id, state, unigrams)
            )

        requests = deliver(router, "asked", map_parcels(blocks, build_requests))
        replies = store(
            deliver(
                block_router,
                "answers",
                map_shards(router, [level.shards, requests], handle_requests),
            )
        )
        return map_shards(block_router, [blocks, replies], apply_backoff)


def fit_katz(
    documents: DataFrame,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> KatzModel:
    """Fit a model on all n-grams of up to `order` tokens in the `text` column, writing its tables to shared storage.

    Duplicate rows are each counted. An empty input produces a model that treats every token as unknown.
    """
    model_dir = new_scratch_path(documents.sparkSession, "model")
    with temporary_scratch():
        blocks_path = new_scratch_path(documents.sparkSession, "blocks")
        with temporary_scratch():
            raw_blocks, router = _blocks(
                documents.select(F.lit(0).alias("doc_id"), "text"), block_bytes, fan_out
            )
            # There are no more tokens than bytes, which bounds the number of contexts above this threshold.
            salt_threshold = max(
                block_bytes // 32, router.shards * block_bytes // MAX_SALTED_CONTEXTS, 1
            )
            counts = _count_words(raw_blocks, router, salt_threshold)
            vocabulary, frequent_ngrams = store(
                filter_by_kind(counts, "vocabulary"), f"{model_dir}/words"
            ), _collect_frequent_ngrams(counts, 1)
            model = KatzModel(
                router,
                vocabulary,
                UnigramModel.of(*_count_of_counts(counts)),
                (),
                block_bytes,
            )
            blocks = store(
                _with_word_ids(raw_blocks, filter_by_kind(counts, "ids"), router),
                blocks_path,
            )
        totals, num_documents = None, documents.count()
        for next_order in range(2, order + 1):
            partitioner = NgramPartitioner.of(
                next_order,
                router.shards,
                salt_threshold,
                num_documents,
                frequent_ngrams,
            )
            path, emit_totals = f"{model_dir}/order{next_order}", next_order < order
            counts = _count_ngrams(
                blocks, totals, model, partitioner, salt_threshold, emit_totals
            )
            # The fitted model does not need the `totals`, so when they are emitted, copy the tables out separately.
            counts = store(counts, None if emit_totals else path)
            tables = filter_by_kind(counts, "model")
            if emit_totals:
                tables, totals, frequent_ngrams = (
                    store(tables, path),
                    filter_by_kind(counts, "totals"),
                    _collect_frequent_ngrams(counts, next_order),
                )
            model = replace(
                model, levels=(*model.levels, _fit_level(counts, tables, partitioner))
            )
    return model


def _id_columns_ddl(order: int) -> str:
    return ", ".join(f"{name} long" for name in word_columns(order))


def _blocks(
    documents: DataFrame, block_bytes: int, fan_out: int
) -> tuple[DataFrame, ArrowShardRouter]:
    """Encode and store `documents` as blocks, and return the blocks with their router."""
    rows = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy() + 1
            yield from (
                batch[row_slice]
                for row_slice in batch_slices(sizes, math.ceil(block_bytes / 16))
            )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Parcel]:
        for block_idx, group in enumerate(
            batch_by_size(
                split_batches(batches), block_bytes, lambda batch: batch.nbytes
            )
        ):
            # Any prime larger than a task's block count keeps the ids unique and distributes them across tasks.
            block_id = TaskContext.get().partitionId() * 1_000_003 + block_idx
            yield Parcel.of(
                block_id, "block", *ngrams.encode(pa.Table.from_batches(group))
            )

    blocks = store(to_parcels(rows, encode_blocks))
    return blocks, ArrowShardRouter(max(1, blocks.count()), fan_out)


def _decode_block(parcel: Parcel) -> Block:
    return Block(parcel.open(0), parcel.open(1), parcel.open(2)["code"].to_numpy())


def _load_scoring_state(
    parcel: Parcel, order: int, unigrams: UnigramModel
) -> BackoffState:
    """Load a block's backoff state for scoring `order`, initializing it if no higher order has been scored."""
    if parcel.kind == "block":
        return BackoffState.of(_decode_block(parcel), order, unigrams)
    return BackoffState(parcel.open(0), parcel.open(1), parcel.open(2))


def _pack_scores(block_id: int, state: BackoffState, unigrams: UnigramModel) -> Parcel:
    return Parcel.of(block_id, "scores", state.finished(unigrams))


def _build_reply(requests: pa.Table, **answers: pa.Array) -> pa.Table:
    return pa.table({"shard": requests["block"], "slot": requests["slot"], **answers})


def _with_shard(ngram_table: pa.Table, partitioner: NgramPartitioner) -> pa.Table:
    return ngram_table.append_column("shard", partitioner.shards(ngram_table))


def _ordered_replies(
    block_router: ArrowShardRouter,
    kind: str,
    shard: int,
    requests: pa.Table,
    **results: np.ndarray,
) -> Iterator[Parcel]:
    """Partition lookup results by requesting block, preserving request order.

    No row index is needed: rows exchanged between one block and one shard always share a parcel and stay in order.
    """
    return block_router.deal(
        kind, pa.table({"shard": requests["block"], **results}), sender=shard
    )


def _sort_by_slot(replies: pa.Table) -> pa.Table:
    indices = np.empty(len(replies), np.int64)
    indices[replies["slot"].to_numpy()] = np.arange(len(replies))
    return replies.drop_columns("slot").take(indices)


def _shuffle_words(
    blocks: DataFrame, router: ArrowShardRouter, columns: list[str]
) -> DataFrame:
    def partition_words(block: Parcel) -> Iterator[Parcel]:
        words = block.open(1).select(columns)
        words = words.append_column(
            "slot", pa.array(np.arange(len(words), dtype=np.int32))
        )
        words = words.append_column(
            "shard", ngrams.word_shards(words["word"], router.shards)
        )
        return router.deal("words", words, block=block.shard)

    return deliver(router, "words", map_parcels(blocks, partition_words))


def _with_word_ids(
    blocks: DataFrame, word_ids: DataFrame, block_router: ArrowShardRouter
) -> DataFrame:
    """Replace each word string in the blocks with its id and training count."""

    def reindex_block(block_id: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
        block = next(parcels)
        words, codes = ngrams.reindex_by_word_id(
            _sort_by_slot(block_router.stacked(parcels)), block.open(1)
        )
        yield Parcel.of(block_id, "block", block.open(0), words, codes)

    texts_and_codes = blocks.withColumn(
        "tables", F.array(F.col("tables")[0], F.col("tables")[2])
    )
    return map_shards(
        block_router,
        [texts_and_codes, deliver(block_router, "ids", word_ids)],
        reindex_block,
    )


def _count_words(
    blocks: DataFrame, router: ArrowShardRouter, salt_threshold: int
) -> DataFrame:
    """Count words and return the vocabulary, plus the `ids` of each block's words partitioned by block."""

    def merge_counts(shard: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
        # There is one shard per block and each block lists a word once, so this loads about one block's worth of words.
        rows = router.stacked(parcels)
        words, slots = ngrams.merge_word_counts(rows, shard, router.shards)
        yield Parcel.of(shard, "vocabulary", words)
        yield from _summarize_shard(
            shard,
            pa.table({"w0": words["id"], "count": words["count"]}),
            1,
            salt_threshold,
        )
        yield from router.deal(
            "ids",
            _build_reply(
                rows, id=words["id"].take(slots), count=words["count"].take(slots)
            ),
        )

    return store(
        map_shards(
            router, [_shuffle_words(blocks, router, ["word", "count"])], merge_counts
        )
    )


def _count_ngrams(
    blocks: DataFrame,
    totals: DataFrame | None,
    model: KatzModel,
    partitioner: NgramPartitioner,
    salt_threshold: int,
    emit_totals: bool,
) -> DataFrame:
    """Build the count tables for one order. `emit_totals` adds the blocks' n-gram `totals` for the next order."""
    router, order = model.route, partitioner.order
    lower_order_partitioner = model.levels[-1].placement if model.levels else None
    lower_order_discounts = (model.unigrams, *model.levels)[-1].discounts

    def partition_ngrams(block: Parcel, ngram_table: pa.Table) -> Iterator[Parcel]:
        return router.deal(
            "ngrams",
            _with_shard(ngram_table, partitioner),
            **({"block": block.shard} if emit_totals else {}),
        )

    def partition_higher_order_ngrams(
        _: int, parcels: Iterator[Parcel]
    ) -> Iterator[Parcel]:
        block = next(parcels)
        return partition_ngrams(
            block,
            _decode_block(block).counted_ngrams(
                lower_order_partitioner, router.stacked(parcels)
            ),
        )

    def merge_counts(shard: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
        # There is one shard per block and frequent contexts are salted, so this loads about one block's worth of rows.
        rows = router.stacked(parcels)
        ngram_table, lower_order, slots = ngrams.merge_ngram_counts(
            rows, order, lower_order_discounts
        )
        yield Parcel.of(shard, "model", ngram_table, lower_order)
        yield Parcel.of(
            shard,
            "spread",
            *ngrams.filter_salted_contexts(ngram_table, lower_order, partitioner),
        )
        yield from _summarize_shard(shard, ngram_table, order, salt_threshold)
        if emit_totals:
            yield from _ordered_replies(
                router,
                "totals",
                shard,
                rows,
                count=ngram_table["count"].to_numpy().take(slots),
            )

    if lower_order_partitioner:
        partial_counts = map_shards(
            router,
            [blocks, deliver(router, "totals", totals)],
            partition_higher_order_ngrams,
        )
    else:
        partial_counts = map_parcels(
            blocks,
            lambda block: partition_ngrams(
                block, _decode_block(block).counted_bigrams()
            ),
        )
    return map_shards(router, [deliver(router, "ngrams", partial_counts)], merge_counts)


def _summarize_shard(
    shard: int, ngram_table: pa.Table, order: int, salt_threshold: int
) -> Iterator[Parcel]:
    frequent_ngrams = ngram_table.filter(
        pc.greater(ngram_table["count"], salt_threshold)
    )
    yield Parcel.of(shard, "tally", ngrams.tally(ngram_table["count"].to_numpy()))
    yield Parcel.of(
        shard, "common", frequent_ngrams.cast(ngrams.empty_ngram_table(order).schema)
    )


def _collect_frequent_ngrams(counts: DataFrame, order: int) -> list[Row]:
    """Collect the word ids and count of each n-gram frequent enough to be salted when used as a context."""
    return to_rows(counts, "common", f"{_id_columns_ddl(order)}, count long").collect()


def _count_of_counts(counts: DataFrame) -> tuple[dict[int, int], int]:
    """Return the number of distinct n-grams per count, with high counts in one bucket, and the total count."""
    rows = to_rows(counts, "tally", "count long, types long, tokens long")
    sums = rows.groupBy("count").sum("types", "tokens").collect()
    return {count: types for count, types, _ in sums}, sum(
        tokens for *_, tokens in sums
    )


def _fit_level(
    counts: DataFrame, tables: DataFrame, partitioner: NgramPartitioner
) -> NgramLevel:
    """Compute the statistics that need cross-shard aggregation: the discounts and the sums of salted contexts."""
    discounts = ngrams.good_turing_discounts(_count_of_counts(counts)[0])
    context_cols = word_columns(partitioner.order - 1)

    def sum_salted_contexts(parcel: Parcel) -> Iterator[Parcel]:
        sums = ngrams.context_sums(
            parcel.open(0), parcel.open(1), partitioner.order, discounts
        )
        yield Parcel.of(parcel.shard, "sums", sums)

    schema = (
        f"{_id_columns_ddl(len(context_cols))}, count long, kept double, lower double"
    )
    partial_sums = to_rows(
        store(map_parcels(filter_by_kind(counts, "spread"), sum_salted_contexts)),
        "sums",
        schema,
    )
    sums = partial_sums.groupBy(*context_cols).agg(
        *[F.sum(name).alias(name) for name in ngrams.CONTEXT_SUM_COLUMNS]
    )
    return NgramLevel(
        tables,
        partitioner,
        discounts,
        sums.toArrow().sort_by([(name, "ascending") for name in context_cols]),
    )
