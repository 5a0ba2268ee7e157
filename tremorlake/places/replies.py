"""Parse extraction service replies of the form `{"response": {"region": ..., "country": ...}}`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.text import parse_json_object
from tremorlake.places.parsing import clean_region

# Sentinel value the service returns when it finds no country.
NO_COUNTRY = "None"

COUNTRY_IN_REGION = "contains(region, country)"


def clean_replies(replies_df: DataFrame) -> DataFrame:
    """Add cleaned `region` and `country` columns, and an `answered` flag for replies with a parseable response."""
    response = parse_json_object(
        "reply", "response struct<region string, country string>"
    )["response"]
    # The explode_outer generator blocks predicate pushdown, so downstream filters don't re-parse the JSON.
    return replies_df.select(
        "*", F.explode_outer(F.array(response)).alias("response")
    ).select(
        *replies_df.columns,
        clean_region("response.region", "response.country").alias("region"),
        F.nullif(F.trim("response.country"), F.lit(NO_COUNTRY)).alias("country"),
        F.col("response").isNotNull().alias("answered"),
    )
