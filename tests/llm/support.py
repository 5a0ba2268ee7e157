"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.session import create_small_df

SYLLABLES = "an be co da el fi gu ha in jo ka lu mé no or pa qui ra sü to".split()
EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "Two  WORDS", "É\x0bé\xa0ß\x00 \x1c😀"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row score scores fingerprint group identity copy size taken number parts part page host shard kind path pattern "
    "found block side start end text_hash weight value at _range _group"
).split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        + "." * (rng.random() < 0.1)
        for _ in range(n_words)
    ]
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, adding columns whose names collide with the operators' internal columns."""
    df = create_small_df(spark, rows, schema)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_columns_preserved(
    result: DataFrame, input_df: DataFrame, *added_columns: str
) -> None:
    assert result.columns == [*input_df.columns, *added_columns]
    assert {
        value
        for row in result.select("row", "score", "identity", "copy").collect()
        for value in row
    } <= {"extra"}
