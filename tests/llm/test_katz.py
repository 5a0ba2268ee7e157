from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, fail_first_task_attempts, sorted_tuples
from tremorlake.llm.katz import fit_katz
from tremorlake.llm.ngrams import (
    Block,
    context_sums,
    look_up_ngrams,
    merge_ngram_counts,
)
from tremorlake.llm.parcels import ArrowShardRouter
from tremorlake.llm.queries import TABLES, language_model_scores
from tremorlake.session import create_small_df


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"</ s>"]


def ngrams(text: str | None, order: int) -> list[tuple]:
    padded = [b"< s>"] * (order - 1) + tokens(text)
    return [tuple(padded[end - order : end]) for end in range(order, len(padded) + 1)]


def reference_katz(texts: list[str | None], order: int):
    """Return an n-gram probability function that uses the textbook Katz backoff recursion over dictionaries."""
    next_word_counts = defaultdict(Counter)
    count_of_counts = defaultdict(Counter)
    for gram in (
        gram
        for text in texts
        for length in range(1, order + 1)
        for gram in ngrams(text, length)
    ):
        next_word_counts[gram[:-1]][gram[-1]] += 1
    for context, counts in next_word_counts.items():
        count_of_counts[len(context)].update(counts.values())

    def discount(context: tuple, count: int) -> float:
        n = count_of_counts[len(context)]
        if count > 5 or n[1] <= 6 * n[6]:
            return 1
        value = ((count + 1) * n[count + 1] / (count * n[count]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return value if 0 < value < 1 else 1

    @cache
    def estimate_context(context: tuple) -> tuple[dict, float]:
        discounted = {
            word: count * discount(context, count)
            for word, count in next_word_counts[context].items()
        }
        total = next_word_counts[context].total() + (
            sum(discounted.values()) == next_word_counts[context].total()
        )
        lower_mass = (
            sum(probability((*context[1:], word)) for word in discounted)
            if context
            else 0
        )
        return {word: value / total for word, value in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_mass)

    def probability(gram: tuple) -> float:
        seen_probs, backoff = estimate_context(gram[:-1])
        return seen_probs.get(gram[-1]) or backoff * (
            probability(gram[1:]) if len(gram) > 1 else 1
        )

    return probability


def chain(rng: random.Random, n_words: int) -> str:
    """Generate Markov chain text with skewed word frequencies, where each word often determines the next."""
    word_ids = [0]
    for _ in range(n_words):
        word_ids.append(
            word_ids[-1] % 7 + 1 if rng.random() < 0.4 else int(rng.paretovariate(0.4))
        )
    return " ".join(f"W{word_id}" for word_id in word_ids[1:])


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 1 << 20), (2, 1 << 20), (3, 8_000)]
)
def test_scores_match_reference_implementation(spark, order, block_bytes):
    rng = random.Random(order)
    training = [
        *EDGE_CASE_TEXTS,
        chain(rng, 5_000),
        *(chain(rng, 60) for _ in range(80)),
        "same row",
        "same row",
    ]
    texts = [*training, *(chain(rng, 60) for _ in range(20)), "never seen before"]
    model = fit_katz(
        fail_first_task_attempts(documents(spark, enumerate(training))),
        order,
        block_bytes,
        fan_out=4,
    )
    probability = reference_katz(training, order)
    counts = Counter(word for text in training for word in tokens(text))
    rows = [*enumerate(texts), (None, "w1 w2"), (3, "one")]
    assert_same_rows(
        model.score(documents(spark, rows)),
        [
            (
                doc_id,
                len(tokens(text)),
                sum(word in counts for word in tokens(text)),
                sum(
                    math.log10((counts[word] + 1) / (counts.total() + len(counts) + 1))
                    for word in tokens(text)
                ),
                sum(math.log10(probability(gram)) for gram in ngrams(text, order)),
            )
            for doc_id, text in rows
        ],
    )
    assert model.unigrams.tokens == counts.total()
    assert order < 3 or all(len(level.spread_contexts) for level in model.levels)


def test_query_uses_trigram_backoff_model(spark, tmp_path):
    rng = random.Random(5)
    texts = [chain(rng, 60) for _ in range(60)]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    create_small_df(spark, rows, TABLES["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scored = sorted_tuples(
        language_model_scores(spark, str(tmp_path)), "doc_id", "held_out", "score"
    )
    probability = reference_katz(
        [texts[doc_id] for doc_id, held_out, _ in scored if not held_out], 3
    )
    expected = [
        sum(math.log10(probability(gram)) for gram in ngrams(text, 3)) for text in texts
    ]
    assert [score for *_, score in scored] == pytest.approx(expected)
    assert {held_out for _, held_out, _ in scored} == {False, True}


def test_trigram_model_uses_few_bytes_per_ngram(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"w{int(2_000 ** rng.random())}" for _ in range(500))
        for _ in range(200)
    ]
    model = fit_katz(documents(spark, enumerate(texts)).coalesce(1))
    stored_bytes = sum(
        len(table)
        for level in model.levels
        for row in level.shards.collect()
        for table in row.tables
    )
    distinct_ngrams = {
        gram for text in texts for order in (2, 3) for gram in ngrams(text, order)
    }
    assert 0 < stored_bytes < 2.9 * len(distinct_ngrams)


def test_ngrams_with_large_ids_do_not_collide():
    large_id = (1 << 32) - 1
    ids = {"w0": [large_id, 2, large_id], "w1": [large_id] * 3, "w2": [large_id] * 3}
    grams, lower, _ = merge_ngram_counts(
        pa.table({**ids, "count": [1, 2, 4], "lower": [7] * 3}), 3, np.ones(1)
    )
    assert (grams["w0"].to_pylist(), grams["count"].to_pylist()) == (
        [2, large_id],
        [2, 5],
    )
    assert lower["lower"].to_pylist() == [7, 7]


def test_scoring_seen_trigrams_skips_bigram_table(spark):
    texts = [chain(random.Random(seed), 40) for seed in range(10)]
    input_df = documents(spark, enumerate(texts)).coalesce(1)
    model = fit_katz(input_df)
    probability = reference_katz(texts, 3)
    bigrams, trigrams = model.levels
    # Deliberately corrupt the bigram tables with dummy bytes so that any task that reads them fails.
    corrupted = replace(
        bigrams, shards=bigrams.shards.withColumn("tables", F.array(F.lit(b"no table")))
    )
    scored = sorted_tuples(
        replace(model, levels=(corrupted, trigrams)).score(input_df), "doc_id", "score"
    )
    expected = [
        sum(math.log10(probability(gram)) for gram in ngrams(text, 3)) for text in texts
    ]
    assert [score for _, score in scored] == pytest.approx(expected)


def test_shard_router_round_trips_small_and_large_integers_in_order():
    router = ArrowShardRouter(2)
    batches = [[0, 0, 0], [300, 1, (1 << 31) - 1], [1 << 31, 2, 7], [-1, 3, 1 << 62]]
    tables = [
        pa.table(
            {"shard": [1, 0, 1], "n": batch, "word": ["é", "b", ""], "x": [0.5, 1, 2]}
        )
        for batch in batches
    ]
    messages = [
        list(router.deal("rows", table, sender=1_000 * i))[1]
        for i, table in enumerate(tables)
    ]
    for end in range(1, len(batches) + 1):
        assert router.stacked(messages[:end]).to_pydict() == {
            "n": [value for batch in batches[:end] for value in batch[::2]],
            "word": ["é", ""] * end,
            "x": [0.5, 2] * end,
            "sender": [1_000 * (row // 2) for row in range(2 * end)],
        }


def test_lookup_with_large_ids_finds_ngram_or_backs_off():
    large_id, discounts = (1 << 32) - 1, np.ones(1)
    ids = {"w0": [large_id, 2], "w1": [large_id] * 2, "w2": [large_id] * 2}
    grams, lower, _ = merge_ngram_counts(
        pa.table({**ids, "count": [1 << 33, 2], "lower": [9, 7]}), 3, discounts
    )
    queries = pa.table(
        {
            "w0": [large_id, 3, 2, 2],
            "w1": [large_id] * 4,
            "w2": [large_id, large_id, 5, large_id],
        }
    )
    result = look_up_ngrams(
        grams,
        lower,
        context_sums(grams[:0], lower[:0], 3, discounts),
        queries,
        3,
        discounts,
    )
    assert {name: values.tolist() for name, values in result.items()} == {
        "count": [1 << 33, 0, 0, 2],
        "total": [(1 << 33) + 1, 1, 3, 3],
        "freed": [0, 1, 1, 0],
        "lower": [0, 0, 7, 0],
    }


def test_ngrams_too_long_for_one_sort_key_do_not_collide():
    codes = [*range(2_000), *range(10)]
    block = Block(
        pa.table({"n_tokens": [len(codes)]}),
        pa.table({"id": np.arange(2, 2_002)}),
        np.array(codes),
    )
    padded = [0] * 5 + [code + 2 for code in codes]
    expected = sorted({tuple(padded[start : start + 6]) for start in range(len(codes))})
    assert list(zip(*block.ngrams(6).to_pydict().values(), strict=True)) == expected


def test_reference_probabilities_sum_to_one_per_context():
    texts = [chain(random.Random(seed), 200) for seed in range(20)]
    probability = reference_katz(texts, 3)
    vocab = {b"unknown", *(word for text in texts for word in tokens(text))}
    for context in [gram[:2] for gram in ngrams(texts[0], 3)[:30]] + [
        (b"unknown", b"w1"),
        (b"w1", b"unknown"),
    ]:
        assert sum(probability((*context, word)) for word in vocab) == pytest.approx(
            1, abs=1e-9
        )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)
    model = fit_katz(documents(spark, enumerate(chain(rng, 200) for _ in range(50))))
    text = chain(rng, 500)
    shuffled = " ".join(rng.sample(text.split(), 500))
    (_, baseline_score, original_score), (_, _, shuffled_score) = sorted_tuples(
        model.score(documents(spark, enumerate([text, shuffled]))),
        "doc_id",
        "add_one_score",
        "score",
    )
    assert original_score > max(baseline_score, shuffled_score)


def test_empty_model_assigns_probability_one_to_unknown_words(spark):
    assert sorted_tuples(
        fit_katz(documents(spark, [])).score(documents(spark, [(1, "a b")]))
    ) == [(1, 3, 0, 0.0, 0.0)]
