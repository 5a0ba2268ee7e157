"""The four dimension tables. Rows are deduplicated by key before enrichment and surrogate key hashing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions import ColumnOrName, as_column, attributes
from tremorlake.functions.keys import KEY_ATTRIBUTES, named_surrogate_key
from tremorlake.functions.times import utc_now, year_month
from tremorlake.models.events import RECENCY_COLUMNS, current_places
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.latest import latest_rows
from tremorlake.operators.validity import validity_columns
from tremorlake.places.gazetteer import PlaceDescriber
from tremorlake.sources.schemas import LOAD_TIME_COLUMN
from tremorlake.sources.upserts import IS_UPDATE_COLUMN

FIRST_DAY = date(2015, 1, 1)
LAST_DAY = date(2035, 12, 31)

# Event time, update time and id of a dimension row's source record. A refresh uses them to pick the newer row.
SOURCE_ROW_COLUMNS = ("row_effective_date", "source_updated", "source_id")


def build_time() -> Column:
    return utc_now().alias(LOAD_TIME_COLUMN)


def _source_row_columns() -> list[Column]:
    return [F.col("updated").alias("source_updated"), F.col("id").alias("source_id")]


def in_calendar(day: ColumnOrName) -> Column:
    return as_column(day).between(
        F.expr(f"DATE '{FIRST_DAY}'"), F.expr(f"DATE '{LAST_DAY}'")
    )


def date_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Generate one `date_key` per day from `start_date` to `end_date`, inclusive."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days.selectExpr(
        f"date_add(DATE '{start_date}', CAST(id AS int)) AS date_key"
    )


def dim_date(spark: SparkSession) -> DataFrame:
    """Build the date dimension with one row per day. Weeks are ISO weeks and start on Monday."""
    days = date_spine(spark, FIRST_DAY, LAST_DAY).selectExpr(
        "date_key",
        "day(date_key) AS day_of_month",
        "date_format(date_key, 'EEEE') AS day_name",
        "weekday(date_key) + 1 AS day_of_week_iso",
        "weekday(date_key) >= 5 AS is_weekend",
        "weekofyear(date_key) AS iso_week",
        "month(date_key) AS month_number",
        "date_format(date_key, 'MMMM') AS month_name",
        "quarter(date_key) AS quarter",
        "year(date_key) AS year",
    )
    return days.select("*", year_month("date_key").alias("year_month"), build_time())


def deduplicate_magnitude_types(magnitude_types: DataFrame) -> DataFrame:
    """Deduplicate the lookup table by normalised code to prevent join fan-out."""
    code = attributes.magnitude_code("magnitude_type_code").alias("magnitude_type_code")
    return magnitude_types.groupBy(code).agg(
        F.min("magnitude_type_desc").alias("magnitude_type_desc")
    )


def dim_event_classification(
    staged: DataFrame, magnitude_types: DataFrame
) -> DataFrame:
    """Build one row per observed combination of event type, magnitude type and magnitude band."""
    classes = (
        staged.withColumns(attributes.classification_attributes())
        .groupBy(*KEY_ATTRIBUTES["event_class_key"])
        .agg(F.max("time").alias("time"))
    )
    return lookup_join(
        classes, deduplicate_magnitude_types(magnitude_types), ["magnitude_type_code"]
    ).select(
        named_surrogate_key("event_class_key"),
        "event_type",
        "magnitude_type_code",
        "magnitude_type_desc",
        "magnitude_band",
        *validity_columns("time"),
        build_time(),
    )


def build_location_rows(enriched: DataFrame) -> DataFrame:
    """Build location dimension rows from each place's latest record, already enriched with region and country."""
    places = enriched.withColumnRenamed("place", "location").withColumns(
        attributes.hemisphere_attributes()
    )
    return places.select(
        named_surrogate_key("location_key"),
        "location",
        "region",
        "country",
        "lat_hemisphere",
        "lon_hemisphere",
        *validity_columns("time"),
        build_time(),
        *_source_row_columns(),
        F.lit(False).alias(IS_UPDATE_COLUMN),
    )


def dim_location(staged: DataFrame, describe_places: PlaceDescriber) -> DataFrame:
    """Build one row per place string. `describe_places` receives each place once, regardless of its event count."""
    return build_location_rows(describe_places(current_places(staged)))


def dim_alert_status(staged: DataFrame) -> DataFrame:
    """Build one row per alert level, tsunami flag and felt flag, taking the review flag from the latest record."""
    enriched = staged.withColumns(attributes.alert_status_attributes())
    return latest_rows(
        enriched, KEY_ATTRIBUTES["alert_status_key"], RECENCY_COLUMNS
    ).select(
        named_surrogate_key("alert_status_key"),
        "pager_alert_level",
        attributes.alert_rank().alias("pager_alert_rank"),
        attributes.review_flag().alias("reviewed_by_human_flag"),
        "tsunami_flag",
        "felt_by_human_flag",
        *validity_columns("time"),
        build_time(),
        *_source_row_columns(),
    )
