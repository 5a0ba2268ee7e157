"""The main table partitioned by event date, for queries that filter by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.folders import ReadOnlyFolder, OwnedFolder
from tremorlake.functions.times import epoch_ms_to_date
from tremorlake.operators.joins import filter_to_batch_keys, filter_new_rows, union_all
from tremorlake.scratch import materialize
from tremorlake.session import default_settings, get_listing_settings, create_small_df
from tremorlake.sources.schemas import RAW_SCHEMA, to_ddl

_SCHEMA = to_ddl({**RAW_SCHEMA, "event_date": "date"})


class DatePartitionedTable:
    """Append-only table of raw rows in `<folder>/event_date=<date>/`. Existing files are never rewritten."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Filtering on `event_date` enables partition pruning."""
        if not ReadOnlyFolder(self.spark, self.folder).exists():
            return create_small_df(self.spark, [], _SCHEMA)
        with default_settings(self.spark, get_listing_settings(self.spark)):
            return self.spark.read.schema(_SCHEMA).parquet(self.folder)

    def append(self, df: DataFrame) -> None:
        """Append without deduplicating. Rebalancing writes one file per small partition and splits large ones."""
        partitioned_df = df.select(
            *RAW_SCHEMA, epoch_ms_to_date("time").alias("event_date")
        ).hint("rebalance", "event_date")
        # Opening files dominates the cost of a small batch, so parallelize even small writes across tasks.
        with default_settings(
            self.spark,
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"},
        ):
            partitioned_df.write.mode("append").partitionBy("event_date").parquet(
                self.folder
            )

    def load(self, batch_df: DataFrame) -> DataFrame:
        """Append rows whose id is not in any partition, and return per-date statistics read back from the table.

        Spark commits an append one partition at a time, so the new rows are staged until the append completes.
        The next load uses the staged copy to finish an interrupted one.
        """
        self._finish_stopped_loads()
        new_df = materialize(filter_new_rows(batch_df, self.read(), "id"))
        staging_dir = OwnedFolder(self._pending(), "load")
        new_df.write.parquet((staging_dir / "draft").path)
        staging_dir.publish(staging_dir / "rows", within="draft")
        self.append(new_df)
        staging_dir.discard()
        tagged_dfs = [
            new_df.select(
                epoch_ms_to_date("time").alias("event_date"), F.lit(True).alias("added")
            ),
            self.read().selectExpr("event_date", "false AS added", "mag"),
        ]
        return (
            union_all(tagged_dfs)
            .groupBy("event_date")
            .agg(
                F.expr("count_if(NOT added) - count_if(added) AS rows_before"),
                F.expr("count_if(added) AS rows_added"),
                F.expr("count_if(NOT added) AS rows_after"),
                F.max("mag").alias("max_mag"),
            )
            .withColumn("touched", F.col("rows_added") > 0)
        )

    def _pending(self) -> ReadOnlyFolder:
        """Return the staging root. Readers ignore it because its name starts with an underscore."""
        return ReadOnlyFolder(self.spark, self.folder) / "_pending"

    def _finish_stopped_loads(self) -> None:
        for staging_dir in (self._pending() / name for name in self._pending().names()):
            if staging_dir.names() == ["rows"]:
                staged_df = self.spark.read.schema(to_ddl(RAW_SCHEMA)).parquet(
                    (staging_dir / "rows").path
                )
                self.append(
                    materialize(
                        staged_df.exceptAll(
                            filter_to_batch_keys(self.read(), staged_df, ["id"]).select(
                                *RAW_SCHEMA
                            )
                        )
                    )
                )
                staged_df.limit(0).write.parquet((staging_dir / "finished").path)
