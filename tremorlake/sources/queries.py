"""Query entry points that run the source readers on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.scratch import new_scratch_path
from tremorlake.sources import feed, seeds
from tremorlake.sources.inputs import read_input
from tremorlake.sources.warehouse import Warehouse


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid feed responses to one typed row per feature."""
    return feed.flatten_feed(read_input(spark, data_dir, "feed_responses")).drop(
        "fetched_at"
    )


def seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the magnitude lookup as CSV, load it into its staging table, and return the table."""
    path = new_scratch_path(spark, "seed")
    seeds.export_seed(read_input(spark, data_dir, "magnitude_types"), path)
    return seeds.load_seed(Warehouse.scratch(spark), path)
