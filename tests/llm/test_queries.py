"""Tests for the built-in queries and the pipeline, using sample and empty tables."""

from __future__ import annotations

import html
import re

import duckdb
import pytest
from tests.llm.support import documents
from tests.support import assert_matches_sql, read_rows, sorted_tuples
from tremorlake.llm import queries
from tremorlake.llm.simhash import near_duplicate_groups
from tremorlake.session import create_small_df

TOKEN_PATTERN = re.compile(r'token = "([0-9a-f]{40})"', re.IGNORECASE)


@pytest.fixture(scope="module")
def nothing_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("nothing")
    for name, schema in queries.TABLES.items():
        create_small_df(spark, [], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
    )
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample_dir),
        connection,
        queries.NEAREST_EMBEDDINGS_SQL,
    )


def test_main_texts_match_article_content(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = sorted(
        (page["page_id"], extract_article(page["html"]))
        for page in read_rows(sample_dir, "pages")
    )
    assert (
        sorted_tuples(queries.page_main_texts(spark, sample_dir), "page_id", "text")
        == expected
    )


def test_held_out_toxicity_predictions_meet_f1_threshold(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    scored = queries.toxicity_scores(spark, sample_dir).where("held_out").collect()
    pairs = [
        (row.predicted, labels[row.doc_id]) for row in scored if row.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.8


def test_flags_all_tokens_as_secrets_without_false_positives(spark, sample_dir):
    texts = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = sorted(
        (doc_id, match.start(1))
        for doc_id, text in texts
        for match in TOKEN_PATTERN.finditer(text)
    )
    assert (
        sorted_tuples(
            queries.secret_findings(spark, sample_dir).where("is_secret"),
            "doc_id",
            "start",
        )
        == expected
        != []
    )
