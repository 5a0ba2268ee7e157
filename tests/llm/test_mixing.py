from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
)
from tests.support import configured, fail_first_task_attempts, sorted_tuples
from tremorlake.llm.mixing import (
    MixConfig,
    round_robin_weights,
    weights_from_table,
    mix_documents,
    plan_mix,
)
from tremorlake.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
RECIPE = MixConfig(round_robin_weights([3, 1, 2]), volume=1.5, max_epochs=2)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def make_corpus() -> list[tuple]:
    rng = random.Random(6)
    sources = ["hot"] * 6 + ["B", "a", "é", "😀", "￮", None]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000),
        *(random_text(rng, rng.randint(1, 400)) for _ in range(300)),
    ]
    rows = [(doc_id, rng.choice(sources), text) for doc_id, text in enumerate(texts)]
    return [*rows, rows[20], rows[20], (None, "a", "no id"), (900, "wordless", "")]


def reference_source_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        remaining = budget - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap
    return capped


def test_samples_each_source_exactly_to_target(spark, any_size):
    rows = make_corpus()
    sizes = Counter()
    sampled_words = Counter()
    for _, source, text in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: [3, 1, 2][rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = reference_source_targets(sizes, weights, 1.5 * sizes.total(), 2)
    plan = plan_mix(
        fail_first_task_attempts(documents(spark, rows, DOCUMENTS_SCHEMA)), RECIPE
    ).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(words(row[2]))) for row in rows
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    input_df = documents(spark, make_corpus(), DOCUMENTS_SCHEMA)
    baseline = sorted_tuples(plan_mix(input_df, RECIPE))
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        assert sorted_tuples(plan_mix(input_df.repartition(5), RECIPE)) == baseline
    assert (
        sorted_tuples(plan_mix(input_df, MixConfig(RECIPE.weigh, 1.5, 2, seed=1)))
        != baseline
    )


def test_mixed_word_counts_match_plan(spark):
    rows = make_corpus()
    planned_counts = Counter()
    actual_counts = Counter()
    input_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    texts = {doc_id: text for doc_id, _, text in rows}
    for row in plan_mix(input_df, RECIPE).collect():
        planned_counts[row.doc_id] += row.taken
    mixed_df = mix_documents(input_df, RECIPE)
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text) and row.epoch in (1, 2)
        actual_counts[row.doc_id] += len(words(row.text))
    assert actual_counts == planned_counts
    assert_columns_preserved(mixed_df, input_df, "epoch")


def test_table_weights_exclude_unlisted_sources_and_respect_epoch_cap(spark):
    input_df = documents(
        spark, [(1, "a", "w w w"), (2, None, "w w"), (3, "c", "w")], DOCUMENTS_SCHEMA
    )
    weights = weights_from_table(
        create_small_df(
            spark, [("a", 1.0), (None, 5.0)], "source string, weight double"
        )
    )
    assert sorted_tuples(
        plan_mix(input_df, MixConfig(weights, 10, 3)), "doc_id", "taken"
    ) == [(1, 9), (2, 6), (3, 0)]
