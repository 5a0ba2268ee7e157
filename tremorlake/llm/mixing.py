"""Mix sources according to target weights, with exact word counts.

Each document gets a hash-based sort key. A source's documents are range-partitioned and sorted by that key, a
distributed prefix sum gives each document's word offset, and the source is truncated at its word budget. If the
budget exceeds the source's size, the source is first repeated for full epochs. No task processes more than one
range partition of a source, regardless of the source's size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.operators.joins import lookup_join
from tremorlake.scratch import materialize, materialize_observed
from tremorlake.session import get_shuffle_partitions

_WHITESPACE_CHAR = r"[\x20\x09-\x0D]"
_WORD_CHAR = r"[^\x20\x09-\x0D]"
_DOCUMENT_KEY = ["doc_id", "source", "text_hash"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources.

    `weigh` adds a `weight` column to (source, source_size) rows; sources with a null or zero weight get no budget.
    The total budget, `volume` times the total word count, is allocated by weight, with each source capped at
    `max_epochs` epochs.
    """

    weigh: Callable[[DataFrame], DataFrame]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def weights_from_table(weights_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a weighting function from a (source, weight) table. Duplicate sources use their maximum weight."""
    max_weights_df = weights_df.groupBy("source").agg(F.max("weight").alias("weight"))
    return lambda sources_df: lookup_join(sources_df, max_weights_df, ["source"])


def round_robin_weights(weights: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Build a function that assigns `weights` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = prefix_sums(
            sources_df, [], [F.asc_nulls_last("source")], rank=F.lit(1)
        )
        weight = F.lit(list(weights))[(F.col("rank") % len(weights)).cast("int")]
        return ranked_df.withColumn("weight", weight).drop("rank")

    return assign_weights


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{_WORD_CHAR}+")), F.lit(0)).cast(
        "long"
    )


def prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add an exclusive prefix sum for each of `values`, grouped by `keys` and ordered by `order_by`.

    Rows are range-partitioned, sorted and materialized to pin the partition boundaries. Each partition then
    needs only the totals of the preceding partitions: one row per key and partition.
    """
    sorted_df = materialize(
        df.repartitionByRange(get_shuffle_partitions(df.sparkSession), *keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                **values,
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    frame = (Window.unboundedPreceding, -1)
    group_key = F.struct(F.lit(0), *keys)
    offset_window = Window.partitionBy("_group").orderBy("_range").rowsBetween(*frame)
    local_window = (
        Window.partitionBy("_group", "_range").orderBy("_position").rowsBetween(*frame)
    )
    sorted_df = sorted_df.withColumn("_group", group_key)
    offsets_df = (
        sorted_df.groupBy("_group", "_range")
        .agg(*[F.sum(name).alias(name) for name in values])
        .select(
            "_group",
            "_range",
            F.struct(*[F.sum(name).over(offset_window).alias(name) for name in values]),
        )
        .toDF("_group", "_range", "_carried")
    )
    local_sums_df = sorted_df.withColumns(
        {name: F.zeroifnull(F.sum(name).over(local_window)) for name in values}
    )
    return (
        local_sums_df.join(offsets_df, ["_group", "_range"])
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(F.col("_carried")[name])
                for name in values
            }
        )
        .drop("_group", "_range", "_position", "_carried")
    )


def compute_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return (source, source_size, target), redistributing any budget above a source's cap by weight.

    Uses water-filling: all uncapped sources get the same level, in words per unit of weight. With sources sorted
    by cap / weight and exactly the first i capped, the level is the remaining words divided by the remaining
    weight. Any incorrect i underestimates the level, so the maximum over all i is the correct one.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * F.lit(float(config.max_epochs))
    weighted_df, (total_words, total_weight) = materialize_observed(
        config.weigh(sources_df).withColumn(
            "weight", F.greatest(weight.cast("double"), F.lit(0.0))
        ),
        F.zeroifnull(F.sum("source_size")),
        F.zeroifnull(F.sum("weight")),
    )
    cumulative_df = prefix_sums(
        weighted_df.where(weight > 0),
        [],
        [cap / weight, "source"],
        capped=cap,
        used=weight,
    )
    candidate_level = (config.volume * total_words - F.col("capped")) / F.greatest(
        total_weight - F.col("used"), weight
    )
    level = cumulative_df.agg(F.zeroifnull(F.max(candidate_level))).first()[0]
    return weighted_df.select(
        "source", "source_size", F.least(cap, level * weight).alias("target")
    )


def plan_mix(documents_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return (doc_id, source, text_hash, size, source_size, target, taken) for each (doc_id, source, text) row.

    `taken` is the number of words sampled across all epochs. It sums to each source's rounded target, so one
    document per source may be truncated in its last epoch. A null source is treated as its own source, and null
    or empty texts have size 0. Long texts are counted in full, and duplicate rows count as separate documents.
    Empty input yields no rows, extra columns are ignored, and the result is deterministic.
    """
    sizes_df = materialize(
        documents_df.select(
            "doc_id",
            "source",
            F.xxhash64("text").alias("text_hash"),
            word_count("text").alias("size"),
        )
    )
    sources_df = materialize(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id", "text_hash")
    offsets_df = prefix_sums(
        sizes_df, ["source"], [sort_key, "doc_id"], before=F.col("size")
    )
    full_epochs = F.expr("budget div nullif(source_size, 0)")
    remainder = F.try_mod("budget", "source_size")
    sampled_words = full_epochs * F.col("size") + F.least(
        "size", F.greatest(remainder - F.col("before"), F.lit(0))
    )
    return (
        lookup_join(
            offsets_df, compute_source_targets(sources_df, config), ["source"], "inner"
        )
        .withColumn("budget", F.floor(F.col("target") + 0.5))
        .select(
            *_DOCUMENT_KEY,
            "size",
            "source_size",
            "target",
            F.zeroifnull(sampled_words).alias("taken"),
        )
    )


def mix_documents(
    documents_df: DataFrame, config: MixConfig, epoch_col: str = "epoch"
) -> DataFrame:
    """Return one row per document and epoch in which it is sampled, with `text` truncated to the sampled words.

    All columns are preserved. The 1-based epoch number is written to `epoch_col`, overwriting any existing column
    of that name. Duplicates on (doc_id, source, text) are sampled separately, but all take their remaining
    columns from one of the duplicate rows.
    """
    plan_df = plan_mix(documents_df, config).select(
        F.struct(*_DOCUMENT_KEY).alias("identity"), "size", "taken"
    )
    join_key = F.struct(
        "doc_id", "source", F.xxhash64("text").alias("text_hash")
    ).alias("identity")
    row_num = F.row_number().over(
        Window.partitionBy("identity").orderBy(
            F.to_json(F.col("row").dropFields("text"))
        )
    )
    deduped_df = (
        documents_df.select(join_key, F.struct("*").alias("row"))
        .withColumn("copy", row_num)
        .where("copy = 1")
    )
    limit = (F.col("taken") - (F.col("number") - 1) * F.col("size")).try_cast("int")
    truncated = F.array_join(
        F.slice(
            F.split("row.text", f"(?<={_WORD_CHAR})(?={_WHITESPACE_CHAR})", limit + 1),
            1,
            limit,
        ),
        "",
    )
    text = F.when(limit < F.col("size"), truncated).otherwise(F.col("row.text"))
    return (
        deduped_df.join(materialize(plan_df.where("taken > 0")), "identity")
        .withColumn(
            "number",
            F.explode(F.sequence(F.lit(1), F.expr("int((taken + size - 1) div size)"))),
        )
        .select(
            F.col("row")
            .withField("text", text)
            .withField(f"`{epoch_col}`", F.col("number"))
            .alias("row")
        )
        .select("row.*")
    )
