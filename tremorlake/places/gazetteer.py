"""Match place descriptions against the country reference table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.text import normalize_name
from tremorlake.operators.joins import lookup_join
from tremorlake.places.parsing import clean_region, ending, locality

MAX_EDIT_DISTANCE = 2

# Takes a DataFrame with one row per distinct `place` and adds `region` and `country` columns.
PlaceDescriber = Callable[[DataFrame], DataFrame]


def _countries_by_suffix(countries_df: DataFrame) -> DataFrame:
    return countries_df.groupBy(normalize_name("country_name").alias("ending")).agg(
        F.min("country_name").alias("country")
    )


def with_country(df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Add `country` by looking up the suffix of `place`; null if there is no match."""
    return lookup_join(
        df.withColumn("ending", ending("place")),
        _countries_by_suffix(countries_df),
        ["ending"],
    ).drop("ending")


def gazetteer(countries_df: DataFrame) -> PlaceDescriber:
    """Return a rule-based describer that matches the suffix to a country and takes the region from the text before it."""

    def describe_places(places_df: DataFrame) -> DataFrame:
        return with_country(places_df, countries_df).withColumn(
            "region", clean_region(locality("place"), "country")
        )

    return describe_places


def spelling_suggestions(raw_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Fuzzy-match each unrecognised suffix (the text after the last comma) to the nearest country within two edits.

    Only distinct suffixes are compared, and only against country names of a similar length.
    """
    lookup_df = _countries_by_suffix(countries_df)
    candidates_df = lookup_df.selectExpr(
        "ending AS name",
        "country",
        f"explode(sequence(length(ending) - {MAX_EDIT_DISTANCE}, length(ending) + {MAX_EDIT_DISTANCE})) AS length",
    )
    unmatched_df = (
        raw_df.where(F.col("place").contains(","))
        .groupBy(ending("place").alias("ending"))
        .agg(F.count("*").alias("row_count"))
        .where("ending != ''")
        .join(lookup_df, "ending", "left_anti")
    )
    return (
        unmatched_df.join(candidates_df, F.length("ending") == F.col("length"), "left")
        .withColumn("edits", F.levenshtein("ending", "name"))
        .groupBy("ending", "row_count")
        .agg(
            F.min(
                F.when(
                    F.col("edits") <= MAX_EDIT_DISTANCE, F.struct("edits", "country")
                )
            ).alias("nearest")
        )
        .select("ending", "row_count", "nearest.country", "nearest.edits")
    )
