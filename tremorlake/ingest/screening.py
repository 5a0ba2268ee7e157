"""Pre-load checks and previews for a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.times import epoch_ms_to_timestamp
from tremorlake.ingest.audit import next_watermark
from tremorlake.operators import bloom
from tremorlake.sources.tables import Table


def preview(batch_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the latest rows with readable timestamps and the batch's total row count."""
    newest_first = [F.desc_nulls_last(name) for name in ("time", "updated", "id")]
    return (
        batch_df.orderBy(*newest_first)
        .limit(num_rows)
        .select(
            F.row_number().over(Window.orderBy(*newest_first)).alias("row_no"),
            batch_df.groupBy().count().scalar().alias("total_rows"),
            "id",
            "place",
            F.col("mag").alias("magnitude"),
            epoch_ms_to_timestamp("time").alias("event_time"),
            epoch_ms_to_timestamp("updated").alias("updated_time"),
            "tsunami",
            "type",
            "longitude",
            "latitude",
            F.col("depth").alias("depth_km"),
        )
    )


def watermarks_by_network(batch_df: DataFrame) -> DataFrame:
    """Return each network's next watermark and the gap before it, in milliseconds, that no load would request."""
    watermark_ms = next_watermark("max_time")
    return (
        batch_df.groupBy("net")
        .agg(F.count("*").alias("batch_rows"), F.max("time").alias("max_time"))
        .withColumns(
            {
                "next_watermark": epoch_ms_to_timestamp(watermark_ms),
                "skipped_ms": watermark_ms - F.col("max_time") - 1,
            }
        )
    )


def strict_preflight(batch_df: DataFrame, main_df: DataFrame) -> DataFrame:
    """Count, per network, the rows that `id NOT IN (the network's loaded ids)` would insert or silently block."""
    combined_df = batch_df.selectExpr("net", "id", "true AS landed").unionByName(
        main_df.selectExpr("net", "id", "false AS landed")
    )
    id_counts_df = combined_df.groupBy("net", "id").agg(
        F.expr("count_if(landed) AS in_batch"),
        F.expr("count_if(NOT landed) AS in_main"),
    )
    network_counts_df = id_counts_df.groupBy("net").agg(
        F.expr("sum(in_batch) AS batch_rows"),
        F.expr("sum(in_main) AS main_rows"),
        F.expr("sum(if(id IS NOT NULL AND in_main > 0, in_batch, 0)) AS known_rows"),
        F.expr("sum(if(id IS NOT NULL AND in_main = 0, in_batch, 0)) AS unknown_rows"),
        F.expr("sum(if(id IS NULL, in_main, 0)) AS main_null_ids"),
    )
    inserted_rows_sql = "CASE WHEN main_rows = 0 THEN batch_rows WHEN main_null_ids > 0 THEN 0 ELSE unknown_rows END"
    return (
        network_counts_df.where("batch_rows > 0")
        .selectExpr(
            "net",
            "batch_rows",
            "known_rows",
            "main_null_ids",
            f"{inserted_rows_sql} AS inserted_rows",
        )
        .withColumn("blocked_rows", F.expr("batch_rows - known_rows - inserted_rows"))
    )


class KnownIdBloomFilter:
    """A persisted Bloom filter of the loaded ids, using two bytes per id.

    There are no false negatives, so only possible matches need an exact lookup in the main
    table. Call `add` after each load, and `rebuild` before the table has grown by 50%.
    """

    def __init__(self, table: Table):
        self.table = table

    def rebuild(self, main_df: DataFrame) -> None:
        self._store(main_df, bloom.required_blocks(main_df.count()), None)

    def add(self, loaded_df: DataFrame) -> None:
        filter_df, num_blocks = self._stored()
        self._store(loaded_df, num_blocks, filter_df)

    def screen(self, batch_df: DataFrame) -> DataFrame:
        """Return one row per non-null id in the batch, with its `batch_rows` count and `maybe_known` flag."""
        filter_df, num_blocks = self._stored()
        id_counts_df = (
            batch_df.where("id IS NOT NULL")
            .groupBy("id")
            .agg(F.count("*").alias("batch_rows"))
        )
        return bloom.might_contain(
            id_counts_df, "id", filter_df, num_blocks, "maybe_known"
        )

    def _store(
        self, df: DataFrame, num_blocks: int, base_filter_df: DataFrame | None
    ) -> None:
        self.table.replace(
            bloom.build_bloom_filter(df, "id", num_blocks, base_filter_df).withColumn(
                "blocks", F.lit(num_blocks)
            )
        )

    def _stored(self) -> tuple[DataFrame, int]:
        filter_df = self.table.read()
        first_row = filter_df.select("blocks").first()
        return filter_df, first_row["blocks"] if first_row else 1
