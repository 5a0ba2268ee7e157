"""Queries that run the operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorlake.llm.boilerplate import extract_main_text
from tremorlake.llm.decontamination import find_contamination
from tremorlake.llm.katz import fit_katz
from tremorlake.llm.mixing import MixConfig, round_robin_weights, plan_mix
from tremorlake.llm.search import quantize, top_inner_products
from tremorlake.llm.secrets import (
    find_candidates,
    fit_forest,
    label_with_heuristics,
    score_findings,
)
from tremorlake.llm.simhash import near_duplicate_groups
from tremorlake.llm.substrings import remove_duplicate_substrings
from tremorlake.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from tremorlake.scratch import materialize

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>",
}

STANDARD_MIX = MixConfig(round_robin_weights([3, 1, 2]), volume=1.5, max_epochs=2)

# DuckDB SQL equivalent of `nearest_embeddings`, assuming all vectors have the same dimension.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query.vec_id AS query_id,
       row_number() OVER (PARTITION BY query.vec_id ORDER BY list_inner_product(query.vector, other.vector) DESC,
                          other.vec_id)::INTEGER AS rank,
       other.vec_id,
       list_inner_product(query.vector, other.vector)::BIGINT AS score
FROM vectors AS query JOIN vectors AS other ON other.vec_id != query.vec_id
WHERE query.vec_id % 100 = 0
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast the columns declared in `TABLES`, leaving any other columns unchanged."""
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(TABLES[name])
    }
    return spark.read.parquet(f"{data_dir}/{name}.parquet").withColumns(casts)


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum doc_id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text with boilerplate removed, and its length in code points."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "repeated_blocks",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every benchmark item found in a document, with the position and similarity of the matching passage."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and the SHA-256 of the remaining content."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. One fifth of the labels is held out."""
    documents_df = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(5) == 0
    model = fit_toxicity(
        documents_df, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(documents_df, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "offending"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `STANDARD_MIX` samples from each document, with its source's size and target."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), STANDARD_MIX)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the Katz backoff and add-one unigram models.

    One seventh of the documents is held out from training.
    """
    documents_df = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(7) == 2
    model = fit_katz(documents_df.where(~is_held_out))
    return model.score(documents_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.unigrams.tokens).cast("long").alias("train_tokens"),
        F.col("add_one_score").alias("base_score"),
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th vec_id, quantizing vectors in steps of 1/1024."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_inner_products(
        vectors_df.where(F.col("vec_id") % 100 == 0), vectors_df, k=10
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate secret with the forest model's prediction. Values are redacted to a prefix and a hash."""
    candidates_df = materialize(
        find_candidates(read_table(spark, data_dir, "documents"), path="source")
    )
    return score_findings(
        candidates_df, fit_forest(label_with_heuristics(candidates_df))
    ).select(
        "doc_id",
        "start",
        F.length("value").alias("length"),
        F.left("value", F.lit(4)).alias("preview"),
        F.sha2("value", 256).alias("value_sha256"),
        "score",
        "is_secret",
    )
