from __future__ import annotations

import math
import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_columns_preserved,
    documents,
    random_text,
)
from tests.support import sorted_tuples
from tremorlake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def random_sentence(rng: random.Random, is_toxic: bool) -> str:
    # The toxic terms are synthetic: two fixed words and a stem with random suffixes.
    word = (
        rng.choice(["Zork", "blarg", "wretz" + "".join(rng.choices(SYLLABLES, k=2))])
        if is_toxic
        else "to"
    )
    return f"{random_text(rng, 5)} {word} {random_text(rng, 4)}".replace(
        ".", ""
    ) + rng.choice(".!?")


@pytest.fixture(scope="module")
def cases() -> list[tuple[str, list[str]]]:
    """Generate (text, toxic sentences) pairs."""
    rng, examples = random.Random(7), []
    for i in range(900):
        toxic_sentences = [
            random_sentence(rng, True)
            for _ in range(rng.randint(1, 2) if i % 5 == 0 else 0)
        ]
        all_sentences = toxic_sentences + [
            random_sentence(rng, False) for _ in range(rng.randint(1, 15))
        ]
        examples.append(
            (
                rng.choice(" \n").join(rng.sample(all_sentences, len(all_sentences))),
                toxic_sentences,
            )
        )
    return examples


@pytest.fixture(scope="module")
def corpus(spark, cases):
    return documents(spark, enumerate(text for text, _ in cases))


@pytest.fixture(scope="module")
def labels(spark, cases):
    """Label the first 600 documents, including a few incorrect, null, duplicate and orphaned labels."""
    rows = [
        (doc_id, int(bool(toxic_sentences) or doc_id % 97 == 1))
        for doc_id, (_, toxic_sentences) in enumerate(cases[:600])
    ]
    return documents(
        spark, [*rows, *rows[:9], (700, None), (None, 1), (5_000, 1)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(corpus, labels):
    return fit_toxicity(corpus, labels)


def test_detects_toxic_documents_and_sentences_in_held_out_data(corpus, cases, model):
    rows = score_toxicity(corpus, model).where("doc_id >= 600").collect()
    assert sum(
        (row.score >= 0.5) == bool(cases[row.doc_id][1]) for row in rows
    ) >= 0.98 * len(rows)
    assert sum(
        {span.text for span in row.offending} == set(cases[row.doc_id][1])
        for row in rows
    ) >= 0.98 * len(rows)
    assert all(
        cases[row.doc_id][0][span.start : span.end] == span.text
        for row in rows
        for span in row.offending
    )


def test_sentence_scores_combine_by_noisy_or(spark, model):
    row = score_toxicity(documents(spark, [(1, "Zork. Fine. Blarg!")]), model).first()
    assert len(row.offending) == 2
    assert 1 - row.score == pytest.approx(
        math.exp(-model.leak) * math.prod(1 - span.score for span in row.offending)
    )


def test_handles_edge_case_and_very_long_texts(spark, model):
    long_text = "Nothing wrong here. " * 50_000
    input_df = documents(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, long_text]),
            (0, None),
            (None, "fine"),
            (50, long_text + "ZORK"),
        ],
    )
    assert [
        doc_id
        for doc_id, score in sorted_tuples(
            score_toxicity(input_df, model), "doc_id", "score"
        )
        if score > 0.1
    ] == [50]
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.count() == input_df.count() - 1
    assert_columns_preserved(filtered_df, input_df)


def test_training_sample_is_bounded_and_deterministic(corpus, labels, model):
    assert (
        fit_toxicity(corpus.repartition(3), labels).weights.tolist()
        == model.weights.tolist()
    )
    for undertrained_model in (
        fit_toxicity(corpus, labels, max_documents=3),
        fit_toxicity(corpus, labels, max_bytes=1),
    ):
        assert len(undertrained_model.cues) == 0


def test_model_fitted_without_labels_drops_no_documents(spark, corpus):
    assert (
        drop_toxic(
            corpus, fit_toxicity(corpus, documents(spark, [], LABELS_SCHEMA))
        ).count()
        == corpus.count()
    )
