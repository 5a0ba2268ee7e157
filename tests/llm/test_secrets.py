"""Tests for secret detection and redaction. All credentials are fake, random strings."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_columns_preserved,
    documents,
    random_text,
)
from tests.support import explain_plan, sorted_tuples
from tremorlake.llm import secrets
from tremorlake.llm.secret_features import class_changes, dictionary_coverage

DOCUMENTS_SCHEMA = "doc_id long, text string, file string"


def random_string(
    rng: random.Random,
    length: int,
    alphabet: str = string.ascii_letters + string.digits,
) -> str:
    return "".join(rng.choices(alphabet, k=length))


def example(rng: random.Random) -> tuple[str, str, bool]:
    """Generate a (text, path, is_secret) example whose text contains one candidate secret."""
    line, path, is_secret = rng.choice(
        [
            (
                f'token = "{random_string(rng, 40, "0123456789abcdef")}"',
                "app/main.py",
                True,
            ),
            (
                f"password={random_string(rng, rng.randint(10, 20))}",
                "deploy/.env",
                True,
            ),
            (
                f"use AKIA{random_string(rng, 16, string.ascii_uppercase + '234567')} there",
                "notes.txt",
                True,
            ),
            (
                f"password={random_string(rng, rng.randint(10, 20))}",
                "tests/fixture.py",
                False,
            ),
            (
                f"commit {random_string(rng, 40, '0123456789abcdef')}",
                "notes.txt",
                False,
            ),
            ('token = "your_token_goes_here"', "app/main.py", False),
            (f"card {random_string(rng, 16, string.digits)}", "notes.txt", False),
            ("".join(rng.choices(SYLLABLES[:12], k=10)), "app/main.py", False),
        ]
    )
    return f"{random_text(rng, 8)} {line} {random_text(rng, 8)}", path, is_secret


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(10)
    return [example(rng) for _ in range(900)]


@pytest.fixture(scope="module")
def findings(spark, examples):
    input_df = documents(
        spark,
        [(doc_id, text, path) for doc_id, (text, path, _) in enumerate(examples)],
        DOCUMENTS_SCHEMA,
    )
    label = F.col("doc_id").isin(
        [doc_id for doc_id, sample in enumerate(examples) if sample[2]]
    )
    return secrets.find_candidates(input_df, path="file").withColumns(
        {"is_secret": label, "truth": label}
    )


@pytest.fixture(scope="module")
def forest(findings):
    return secrets.fit_forest(findings.where("doc_id < 600"))


def test_forest_removes_held_out_false_positives(findings, forest):
    predictions = secrets.score_findings(
        findings.where("doc_id >= 600"), forest
    ).collect()
    assert len(predictions) == 300
    assert sum(row.is_secret == row.truth for row in predictions) >= 297


def test_heuristic_labels_are_correct_outside_test_paths(findings):
    labelled = secrets.label_with_heuristics(
        findings.where("path NOT LIKE 'tests/%'")
    ).collect()
    assert len(labelled) > 700 and all(row.is_secret == row.truth for row in labelled)


def test_candidate_offsets_are_relative_to_full_text(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    padded_base64 = "dGhpcyBpcyBtYWRlIHVwIQ=="
    text = f"😀 service_account_password='p@ss-w0rd!', see https://a.example {'word ' * 100_000}{key} {padded_base64}."
    rows = [
        (1, text, None),
        (1, text, None),
        *((2, edge_case, "f") for edge_case in EDGE_CASE_TEXTS),
    ]
    candidates = sorted_tuples(
        secrets.find_candidates(documents(spark, rows, DOCUMENTS_SCHEMA), "file"),
        "start",
        "value",
    )
    assert [value for _, value in candidates] == [
        "service_account_password",
        "p@ss-w0rd!",
        key,
        padded_base64,
    ]
    assert all(text[start:].startswith(value) for start, value in candidates)


def test_redaction_masks_only_secrets(spark, forest):
    clean = [
        *EDGE_CASE_TEXTS,
        "card 4000123412341234, anbecodaelfiguhainjo\n",
        random_text(random.Random(0), 50_000),
    ]
    text_with_secrets = (
        "a password=q7Zt2LmX9vKp4R b card 4000123412341234 c password=Hj3kW8sQz5Yb1N"
    )
    rows = [(doc_id, text, None) for doc_id, text in enumerate(clean)] + [
        (None, text_with_secrets, ".env")
    ] * 2
    input_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    redacted_df = secrets.redact_secrets(input_df, forest, path="file")
    expected_text = (
        "a password=[REDACTED] b card 4000123412341234 c password=[REDACTED]"
    )
    assert sorted_tuples(redacted_df, "doc_id", "text") == [
        *[(None, expected_text)] * 2,
        *enumerate(clean),
    ]
    assert_columns_preserved(redacted_df, input_df)
    assert not re.search("Python|Pandas|Arrow|Exchange", explain_plan(redacted_df))


def test_dictionary_coverage_and_character_class_changes(spark):
    value = F.lit("myPassWord9-keys")
    words = ["pass", "password", "sword", "key"]
    assert tuple(
        spark.range(1)
        .select(dictionary_coverage(value, words), class_changes(value))
        .first()
    ) == (11, 7)


@pytest.mark.parametrize("which", ["false", "NOT is_secret"])
def test_predicts_no_secrets_without_positive_training_examples(findings, which):
    forest = secrets.fit_forest(findings.where(which), dictionary=[])
    assert secrets.score_findings(findings, forest).where("is_secret").count() == 0
