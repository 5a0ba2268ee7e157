"""Query entry points that run place parsing against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.places import extraction, gazetteer, parsing, replies
from tremorlake.sources.inputs import read_input, read_inputs
from tremorlake.sources.warehouse import Warehouse


def place_reply_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extraction service's replies into cleaned region and country values."""
    cleaned_df = replies.clean_replies(read_input(spark, data_dir, "place_replies"))
    return cleaned_df.select("reply_id", "place", "region", "country")


def check_country_not_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replies whose cleaned region still contains the country. An empty result means the check passed."""
    return place_reply_clean(spark, data_dir).where(replies.COUNTRY_IN_REGION)


def place_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, compass bearing and reference town for each distinct place."""
    return parsing.parse_offsets(read_input(spark, data_dir, "quake_raw"))


def country_spelling_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelt country names at the end of place descriptions."""
    return gazetteer.spelling_suggestions(
        *read_inputs(spark, data_dir, "quake_raw", "countries")
    )


def place_extract_hosted_model(
    spark: SparkSession,
    data_dir: str,
    model: extraction.Model | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Return the region and country of each distinct place from archived replies, falling back to `model`.

    Replies are cached in `folder` (a new scratch directory by default), so reruns with the same folder only query
    new places. Without a model, the offline rules are used. `answered_by` records each row's source.
    """
    raw_df, archive_df = read_inputs(spark, data_dir, "quake_raw", "place_replies")
    warehouse = Warehouse(spark, folder) if folder else Warehouse.scratch(spark)
    extractor = extraction.archive_extractor(warehouse, archive_df, model)
    return extractor(raw_df.select("place").where("place IS NOT NULL").distinct())
