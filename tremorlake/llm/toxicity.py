"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

Labels are per document. A logistic model scores each sentence from its *cues*, the word and stem features
that are more common in toxic documents. Noisy-or (Viola, Platt and Zhang, 2005) aggregates these into a document
score, and the weights maximise the likelihood of the labels, so the model learns which sentences are toxic.

A sentence's score is the probability its cues add over the baseline, so a text without cues stays clean
regardless of length. A `leak` term accounts for toxic labels that no sentence explains.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.arrays import find_in_sorted, hash_rows
from tremorlake.llm.text import TokenizedTexts, make_text_udf, text_slices
from tremorlake.scratch import materialize

THRESHOLD = 0.5
# Size limits for the labelled training sample and the model.
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_BYTES = 96 << 20
MAX_FEATURES = 2_000

STEM_LENGTHS = range(3, 9)
# Feature selection thresholds: toxic document frequency, plus the odds ratio and G statistic over the distinct
# sentences containing the feature. Each document contributes at most SENTENCES_PER_DOCUMENT sentences per feature.
MIN_TOXIC_DOCUMENTS = 2
MIN_ODDS_RATIO = 3.0
MIN_ASSOCIATION = 10.0
SENTENCES_PER_DOCUMENT = 5

_BASELINE_LOGIT = -2.0
_ASSOCIATION_AT_UNIT_PENALTY = 20.0
_STEPS, _STEP_SIZE = 400, 0.2
_ASSESSMENT_SCHEMA = "struct<score: double, offending: array<struct<start: int, end: int, score: double, text: string>>>"


class Sentences:
    """A batch of texts split into sentences. A sentence ends at a newline, or at '.', '!' or '?' before a space."""

    def __init__(self, texts: Sequence[str]):
        self.words = TokenizedTexts(texts)
        code_points = self.words.points
        is_terminator = (
            (code_points == ord("."))
            | (code_points == ord("!"))
            | (code_points == ord("?"))
        )
        self.ends = np.flatnonzero(
            (code_points == ord("\n"))
            | (np.roll(is_terminator, 1) & (code_points == ord(" ")))
        )
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        self.text = (
            np.searchsorted(self.words.text_starts, self.starts, side="right") - 1
        )

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and sentence index of every word and stem (word prefix)."""
        words = self.words
        sentence_idx = np.searchsorted(self.ends, words.starts)
        lengths = words.ends - words.starts
        features = [~words.hashes]
        feature_sentences = [sentence_idx]
        for length in STEM_LENGTHS:
            word_idx = np.flatnonzero(lengths > length)
            features.append(
                words.hash_spans(
                    words.starts[word_idx], words.starts[word_idx] + length
                )
            )
            feature_sentences.append(sentence_idx[word_idx])
        return np.concatenate(features).view(np.int64), np.concatenate(
            feature_sentences
        )

    def cues(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) pairs for the features found in `vocabulary`."""
        features, sentence_idx = self.features()
        found, cue_idx = find_in_sorted(features, vocabulary)
        return np.divmod(
            np.unique(sentence_idx[found] * len(vocabulary) + cue_idx),
            max(1, len(vocabulary)),
        )


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each sentence's -log(1 - score) from its summed cue weights. Hazards are additive under noisy-or."""
    return np.logaddexp(0, _BASELINE_LOGIT + weight_sums) - np.logaddexp(
        0, _BASELINE_LOGIT
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted cue hashes, their weights, and the leak (the hazard of a document with no cues)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def assess(self, text: Column | str, threshold: float = THRESHOLD) -> Column:
        """Return struct(score, offending): the probability that the text is toxic, and the flagged sentences.

        Sentences that reach `threshold` are flagged. If only the aggregate score reaches it, the highest-scoring
        sentences are flagged instead. `start` and `end` are zero-based code point offsets.
        """
        return make_text_udf(
            lambda texts: self._assess(texts, threshold), _ASSESSMENT_SCHEMA
        )(text)

    def _assess(self, texts: list[str], threshold: float) -> list[tuple]:
        sentences = Sentences(texts)
        sentence_idx, cue_idx = sentences.cues(self.cues)
        hazards = _hazard(
            np.bincount(sentence_idx, self.weights[cue_idx], len(sentences.text))
        )
        scores = -np.expm1(
            -self.leak - np.bincount(sentences.text, hazards, len(texts))
        )
        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.text, sentence_scores)
        cutoffs = np.where(
            (scores >= threshold) & (max_scores > 0),
            np.minimum(max_scores, threshold),
            np.inf,
        )
        offending = [[] for _ in texts]
        for flagged_idx in np.flatnonzero(sentence_scores >= cutoffs[sentences.text]):
            text_idx = sentences.text[flagged_idx]
            text_start = sentences.words.text_starts[text_idx]
            start = sentences.starts[flagged_idx] - text_start
            end = sentences.ends[flagged_idx] - text_start
            offending[text_idx].append(
                (start, end, sentence_scores[flagged_idx], texts[text_idx][start:end])
            )
        return list(zip(scores, offending, strict=True))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model on the (doc_id, text) rows labelled 0 or 1 in `labels` (doc_id, toxic).

    Training uses up to `max_documents` documents in hash order, stopping before their total size exceeds
    `max_bytes`. Null ids and labels are dropped, an id with conflicting labels is toxic, and duplicate rows count
    once. Without toxic examples, every text gets the same low score.
    """
    sample, toxic_rate = _training_sample(documents, labels, max_documents, max_bytes)
    cues, associations = _select_features(sample, toxic_rate, max_features)

    def encode_bags(texts: list[str]) -> list[tuple]:
        sentences = Sentences(texts)
        sentence_idx, cue_idx = sentences.cues(cues)
        splits = np.searchsorted(sentences.text[sentence_idx], np.arange(1, len(texts)))
        return list(
            zip(
                np.split(np.diff(sentence_idx, prepend=-1) > 0, splits),
                np.split(cue_idx, splits),
                strict=True,
            )
        )

    bag = make_text_udf(
        encode_bags, "struct<opens_sentence: array<boolean>, cue: array<long>>"
    )("text")
    bags = (
        sample.select("lot", "toxic", bag.alias("bag"))
        .select("lot", "toxic", "bag.*")
        .toArrow()
        .sort_by("lot")
    )
    start_flags, cue_lists = (
        bags[name].combine_chunks() for name in ("opens_sentence", "cue")
    )
    is_first = start_flags.flatten().to_numpy(zero_copy_only=False)
    weights, leak = _maximise_likelihood(
        toxic=bags["toxic"].to_numpy(),
        document=start_flags.value_parent_indices().to_numpy()[is_first],
        sentence=np.cumsum(is_first) - 1,
        cue=cue_lists.flatten().to_numpy(),
        penalties=(_ASSOCIATION_AT_UNIT_PENALTY / associations) ** 2,
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def _training_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[DataFrame, float]:
    """Return a materialized (lot, toxic, text) sample and its toxic rate, smoothed to avoid 0 and 1."""
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_documents)
    )
    sample = materialize(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("lot", "toxic")
        .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
    )
    rows = sorted(
        sample.select("lot", "toxic", F.octet_length("text").alias("size")).collect()
    )
    selected = [
        row
        for row, total in zip(rows, accumulate(row.size for row in rows), strict=True)
        if total <= max_bytes
    ]
    toxic_rate = (sum(row.toxic for row in selected) + 0.5) / (len(selected) + 1)
    return (
        sample.where(F.col("lot") <= selected[-1].lot if selected else F.lit(False)),
        toxic_rate,
    )


def _feature_counts(texts: list[str], toxic: np.ndarray) -> pa.RecordBatch:
    """Compute each feature's toxic document frequency and its capped sentence counts in toxic and clean documents."""
    sentences = Sentences(texts)
    features, sentence_idx = sentences.features()
    sentence_hashes = sentences.words.hash_spans(sentences.starts, sentences.ends)
    is_first = np.zeros(len(sentence_hashes), bool)
    is_first[
        np.unique(hash_rows([sentence_hashes, sentences.text]), return_index=True)[1]
    ] = True
    features = features[is_first[sentence_idx]]
    text_idx = sentences.text[sentence_idx[is_first[sentence_idx]]]
    vocabulary, feature_idx = np.unique(features, return_inverse=True)
    pairs, counts = np.unique(feature_idx * len(texts) + text_idx, return_counts=True)
    (feature_idx, text_idx), counts = np.divmod(pairs, len(texts)), np.minimum(
        counts, SENTENCES_PER_DOCUMENT
    )
    columns = {
        "documents": toxic[text_idx],
        "toxic": counts * toxic[text_idx],
        "clean": counts * ~toxic[text_idx],
    }
    sums = {
        name: np.bincount(feature_idx, values, len(vocabulary)).astype(np.int64)
        for name, values in columns.items()
    }
    return pa.record_batch({"feature": vocabulary, **sums})


def _select_features(
    sample: DataFrame, toxic_rate: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with the toxic label, sorted by hash, and their G statistics."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch["text"], 1 << 20):
                yield _feature_counts(
                    texts, batch["toxic"][rows].to_numpy(zero_copy_only=False)
                )

    toxic, clean = F.col("toxic"), F.col("clean")

    def g_test_term(observed: Column, prior: float) -> Column:
        return (
            2
            * observed
            * F.log(F.greatest(observed, F.lit(1)) / (prior * (toxic + clean)))
        )

    top_features = (
        sample.select("toxic", "text")
        .mapInArrow(
            count_features, "feature long, documents long, toxic long, clean long"
        )
        .groupBy("feature")
        .agg(*[F.sum(name).alias(name) for name in ("documents", "toxic", "clean")])
        .where(F.col("documents") >= MIN_TOXIC_DOCUMENTS)
        .where(toxic * (1 - toxic_rate) > MIN_ODDS_RATIO * clean * toxic_rate)
        .select(
            "feature",
            (g_test_term(toxic, toxic_rate) + g_test_term(clean, 1 - toxic_rate)).alias(
                "association"
            ),
        )
        .where(F.col("association") >= MIN_ASSOCIATION)
        .orderBy(F.desc("association"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return top_features["feature"].to_numpy(), top_features["association"].to_numpy()


def _maximise_likelihood(
    toxic: np.ndarray,
    document: np.ndarray,
    sentence: np.ndarray,
    cue: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak with Adam. Weights stay non-negative, and L1 `penalties` zero out redundant ones.

    Strongly associated cues get smaller penalties (Zou, 2006), so spuriously correlated cues can't displace them.
    `toxic` has one value per document and `document` one per sentence; `sentence` and `cue` are parallel index arrays.
    """
    num_cues = len(penalties)
    params = np.append(np.full(num_cues, 0.5), np.log(0.01))
    moment1 = np.zeros(num_cues + 1)
    moment2 = np.zeros(num_cues + 1)
    for step in range(1, _STEPS + 1):
        weights, leak = params[:-1], np.exp(params[-1])
        weight_sums = np.bincount(sentence, weights[cue], len(document))
        hazards = leak + np.bincount(document, _hazard(weight_sums), len(toxic))
        hazard_grad = np.where(toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        logit_grad = hazard_grad[document] / (
            1 + np.exp(-_BASELINE_LOGIT - weight_sums)
        )
        # A pseudocount of one clean document keeps the leak small when there are no labels.
        grad = np.append(
            np.bincount(cue, logit_grad[sentence], num_cues) + penalties,
            leak * (hazard_grad.sum() + 1),
        )
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.9 * moment2 + 0.1 * grad**2
        params = params - _STEP_SIZE * (1 - step / _STEPS) * moment1 / (
            np.sqrt(moment2) + 1e-3
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(np.exp(params[-1]))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return (doc_id, score, offending) for each (doc_id, text) row, including duplicates, based only on its text.

    Null or empty texts get the leak score, and long texts are not truncated. Sentences tied for the highest
    score are flagged together. Empty input returns no rows, and other columns are ignored.
    """
    return documents.select(
        "doc_id", model.assess("text", threshold).alias("found")
    ).select("doc_id", "found.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose `text` scores below `threshold`, preserving all columns."""
    return documents.where(model.assess("text", threshold)["score"] < threshold)
