"""Finding and redacting credentials. Texts are scanned and scored with built-in functions only.

A generous pattern proposes candidates, most of which are long words, numbers or checksums. A random forest,
fitted on labelled findings, removes these false positives (Saha et al., 2020). It looks at a candidate's length,
its character transitions, how much of it is dictionary words, the path of its file, and its neighbouring words.
The fitted trees become SQL expressions, so redacting a corpus takes one pass and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.secret_features import (
    MAX_WORD,
    MIN_WORD,
    candidates,
    split_on_candidates,
    features,
    heuristic_label,
)
from tremorlake.operators.joins import union_all
from tremorlake.scratch import materialize, materialize_counted

THRESHOLD = 0.5
MASK = "[REDACTED]"
# The bounds of the labelled sample that the forest is fitted on, and of the dictionary.
MAX_FINDINGS_PER_LABEL = 10_000
DICTIONARY_WORDS = 1_000
TREES, TREE_DEPTH = 31, 8

_FINDING_COLUMNS = ("value", "before", "after", "path")


@dataclass(frozen=True)
class SecretForest:
    """Each tree is SQL over a struct `x` of features: 1 for a secret and 0 for anything else."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def with_scores(self, rows: DataFrame, findings: Column) -> DataFrame:
        """Add `scores`: for each of an array of findings, the share of the trees that call it a secret."""
        described = rows.withColumn(
            "scores", F.transform(findings, lambda one: features(one, self.dictionary))
        )
        votes = " + ".join(self.trees) or "0"
        return described.withColumn(
            "scores",
            F.expr(f"transform(scores, x -> ({votes}) / {len(self.trees) or 1})"),
        )


def _as_string_column(column: Column | str | None) -> Column:
    return (F.col(column) if isinstance(column, str) else F.lit(column)).cast("string")


def find_candidates(
    documents: DataFrame, path: Column | str | None = None
) -> DataFrame:
    """(doc_id, start, value, before, after, path) for every candidate in the whole texts of (doc_id, text).

    `start` counts code points from 0, and `path` is the column that says where a text came from, if any does.
    Null and empty texts have no candidates, null ids are passed on, and repeated rows count once. An empty
    table gives no rows, and other columns are ignored.
    """
    parts = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        _as_string_column(path).alias("path"),
        split_on_candidates("text").alias("parts"),
    )
    gaps = F.transform(
        F.slice("parts.gaps", 1, F.size("parts.values")), lambda gap: F.length(gap)
    )
    each = F.arrays_zip(
        candidates(F.col("parts"), F.col("path")).alias("finding"), gaps.alias("gap")
    )
    in_text = Window.partitionBy("doc_id", "text_hash", "path").orderBy("number")
    return (
        parts.select("doc_id", "text_hash", F.posexplode(each).alias("number", "each"))
        .select("doc_id", "text_hash", "number", "each.gap", "each.finding.*")
        .distinct()
        .withColumn(
            "start",
            F.sum(F.col("gap") + F.length("value")).over(in_text) - F.length("value"),
        )
        .select("doc_id", "start", *_FINDING_COLUMNS)
    )


def label_with_heuristics(findings: DataFrame) -> DataFrame:
    """The findings that plain rules can label, with `is_secret`: a start where nobody has reviewed any yet."""
    return findings.withColumn(
        "is_secret", heuristic_label(F.struct(*_FINDING_COLUMNS))
    ).where("is_secret IS NOT NULL")


def fit_forest(
    labelled: DataFrame,
    dictionary: Sequence[str] | None = None,
    max_per_label: int = MAX_FINDINGS_PER_LABEL,
) -> SecretForest:
    """Learn from (value, before, after, path, is_secret): per label, the first `max_per_label` in hash order.

    Repeated findings count once, and those without a label not at all. The `dictionary` defaults to the most
    common words around them. Without any labelled finding, the forest calls nothing a secret.
    """
    distinct = labelled.select(
        *_FINDING_COLUMNS, "is_secret", F.xxhash64(*_FINDING_COLUMNS).alias("lot")
    ).distinct()
    by_label = [distinct.where(F.col("is_secret") == label) for label in (False, True)]
    sample, count = materialize_counted(
        union_all(rows.orderBy("lot").limit(max_per_label) for rows in by_label)
    )
    if count == 0:
        return SecretForest((), ())
    dictionary = tuple(_common_words(sample) if dictionary is None else dictionary)
    numbers = features(F.struct(*_FINDING_COLUMNS), dictionary).alias("x")
    described = sample.select("lot", F.col("is_secret").cast("double"), numbers)
    names = described.schema["x"].dataType.names
    # The sample is bounded; in one order and one partition, it gives the same forest on any cluster.
    ordered = materialize(
        described.repartition(1).sortWithinPartitions("lot", "is_secret")
    ).select("is_secret", "x.*")
    classifier = RandomForestClassifier(
        labelCol="is_secret", numTrees=TREES, maxDepth=TREE_DEPTH, seed=0
    )
    trees = classifier.fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(ordered)
    ).trees
    return SecretForest(
        tuple(
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), names)
            for tree in trees
        ),
        dictionary,
    )


def _common_words(sample: DataFrame) -> list[str]:
    around = F.lower(F.concat_ws(" ", "before", "after"))
    words = F.regexp_extract_all(
        around, F.lit(rf"(?<=\P{{L}})[a-z]{{{MIN_WORD},{MAX_WORD}}}(?=\P{{L}})"), 0
    )
    counts = sample.select(F.explode(words).alias("word")).groupBy("word").count()
    return [
        row.word
        for row in counts.orderBy(F.desc("count"), "word").take(DICTIONARY_WORDS)
    ]


def _tree_to_sql(lines: Iterator[str], names: Sequence[str]) -> str:
    """A fitted tree, from the lines that it prints: a leaf, or a test, a tree, the opposite test and a tree."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\d)", line):
        return leaf[1]
    feature, limit = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    low = _tree_to_sql(lines, names)
    _ = next(lines)
    high = _tree_to_sql(lines, names)
    return f"if(x.{names[int(feature)]} <= {limit}D, {low}, {high})"


def score_findings(
    findings: DataFrame, forest: SecretForest, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` and `is_secret` to rows of (value, before, after, path), in place of any such columns."""
    rows = forest.with_scores(
        findings.select(F.struct("*").alias("row")), F.array("row")
    )
    score = F.col("scores")[0]
    scored = (
        F.col("row")
        .withField("score", score)
        .withField("is_secret", score >= threshold)
    )
    return rows.select(scored.alias("row")).select("row.*")


def redact_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path: Column | str | None = None,
    threshold: float = THRESHOLD,
    mask: str = MASK,
) -> DataFrame:
    """Every row, repeated or not, with all its columns and with `mask` in place of each secret in its whole `text`.

    A score equal to `threshold` makes a secret. Null and empty texts stay as they are, and a null path is no path.
    """
    rows = documents.select(
        F.struct("*").alias("row"),
        _as_string_column(path).alias("path"),
        split_on_candidates("text").alias("parts"),
    )
    rows = forest.with_scores(rows, candidates(F.col("parts"), F.col("path")))
    values = F.zip_with(
        "parts.values",
        "scores",
        lambda own, score: F.when(score >= threshold, mask).otherwise(own),
    )
    text = F.array_join(
        F.zip_with(
            "parts.gaps", values, lambda gap, value: F.concat_ws("", gap, value)
        ),
        "",
    )
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
