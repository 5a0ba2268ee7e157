"""Validation, quarantine and profiling of raw data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.attributes import MIN_MAGNITUDE, decode, magnitude_code
from tremorlake.functions.text import normalize_name
from tremorlake.functions.times import (
    epoch_ms_to_date,
    floor_div,
    to_epoch_micros,
    utc_date,
    utc_timestamp,
)
from tremorlake.models.dimensions import in_calendar, deduplicate_magnitude_types
from tremorlake.models.events import current_events_with_id
from tremorlake.operators.joins import union_all
from tremorlake.quality.suites import ACCEPTED_VALUES, RAW_RULES
from tremorlake.session import create_small_df
from tremorlake.sources.schemas import LOAD_TIME_COLUMN
from tremorlake.sources.tables import Table
from tremorlake.sources.warehouse import Warehouse

WARN_AFTER = timedelta(hours=24)


def violated_rules() -> Column:
    """Return the sorted names of the row-level rules that a raw row violates, e.g. 'alert_value,mag_null'."""
    rules = {
        f"{check.column}_{kind}": check.suspect
        for kind, checks in RAW_RULES.items()
        for check in checks
    }
    concat_args = ", ".join(
        f"if({rules[name]}, '{name}', NULL)" for name in sorted(rules)
    )
    return F.expr(f"concat_ws(',', {concat_args})")


def clean_events(raw_df: DataFrame) -> DataFrame:
    """Return the current record for each event, dropping those that violate a rule."""
    return current_events_with_id(raw_df, wide=True).where(violated_rules() == "")


def passes_fact_checks() -> Column:
    """Return whether a clean event also passes the fact checks: minimum magnitude and date dimension range."""
    return (F.col("mag") >= MIN_MAGNITUDE) & in_calendar(epoch_ms_to_date("time"))


def quarantine_rows(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Write clean and invalid rows to separate tables and return the invalid rows with their `reasons`."""
    tables = {
        "clean": warehouse.clean_rows,
        "quarantined": warehouse.table("raw", "quarantined_rows"),
    }
    target_col = F.when(F.col("reasons") == "", "clean").otherwise("quarantined")
    return Table.replace_each(
        tables, raw_df.withColumn("reasons", violated_rules()), target_col
    )["quarantined"]


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return ids with multiple rows. `versions` is 1 for plain duplicates and higher for revised events."""
    return (
        raw_df.where("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct("time", "updated")).alias("versions"),
            F.min("updated").alias("first_updated"),
            F.max("updated").alias("last_updated"),
            F.min("mag").alias("min_mag"),
            F.max("mag").alias("max_mag"),
        )
        .where("row_count > 1")
    )


def find_domain_violations(raw_df: DataFrame) -> DataFrame:
    """Return values outside their column's accepted set. `fixable` marks those that are valid once normalized."""
    accepted = decode(
        "column_name",
        {column: list(map(str, values)) for column, values in ACCEPTED_VALUES.items()},
    )
    return (
        raw_df.where(" OR ".join(check.suspect for check in RAW_RULES["value"]))
        .select(
            LOAD_TIME_COLUMN,
            *[F.col(column).cast("string") for column in ACCEPTED_VALUES],
        )
        .unpivot(LOAD_TIME_COLUMN, list(ACCEPTED_VALUES), "column_name", "bad_value")
        .where(~F.array_contains(accepted, F.col("bad_value")))
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"),
            utc_date(F.min(LOAD_TIME_COLUMN)).alias("first_load_date"),
            utc_date(F.max(LOAD_TIME_COLUMN)).alias("last_load_date"),
        )
        .withColumn("fixable", F.array_contains(accepted, normalize_name("bad_value")))
    )


def magnitude_code_coverage(raw_df: DataFrame, magnitude_types: DataFrame) -> DataFrame:
    """Classify each magnitude code in the data or the lookup table as 'mapped', 'unmapped' or 'unused'."""
    usage_df = (
        raw_df.groupBy("magtype")
        .count()
        .withColumn("magnitude_type_code", magnitude_code())
    )
    coverage_sql = "if(magnitude_type_desc IS NULL, 'unmapped', if(row_count = 0, 'unused', 'mapped'))"
    return (
        union_all([usage_df, deduplicate_magnitude_types(magnitude_types)])
        .groupBy("magnitude_type_code")
        .agg(
            F.min("magnitude_type_desc").alias("magnitude_type_desc"),
            F.expr("coalesce(sum(count), 0) AS row_count"),
            F.count("magtype").alias("spellings"),
        )
        .withColumn("coverage", F.expr(coverage_sql))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, top value frequency and maximum string length.

    Columns of the same data type are unpivoted and aggregated together, so each column is scanned once.
    """
    count_dfs = [
        create_small_df(
            df.sparkSession,
            [(name, 0) for name in df.columns],
            "column_name string, count bigint",
        )
    ]
    for dtype in dict.fromkeys(dtype for _, dtype in df.dtypes):
        long_df = df.unpivot(
            [],
            [name for name, col_type in df.dtypes if col_type == dtype],
            "column_name",
            "value",
        )
        length = "length(value)" if dtype == "string" else "int(NULL)"
        agg_df = long_df.groupBy("column_name", "value").count()
        count_dfs.append(
            agg_df.selectExpr(
                "column_name",
                "count",
                "value IS NOT NULL AS filled",
                f"{length} AS length",
            )
        )
    return (
        union_all(count_dfs)
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(filled, 0, count)) AS null_rows"),
            F.expr("count_if(filled) AS distinct_values"),
            F.expr("max(if(filled, count, 0)) AS top_value_rows"),
            F.max("length").alias("max_length"),
        )
    )


def freshness(
    tables: Mapping[str, DataFrame],
    checked_at: datetime,
    warn_after: timedelta = WARN_AFTER,
) -> DataFrame:
    """Return the age of each table's latest load and a 'pass' or 'warn' status. Empty tables get 'warn'."""
    latest_loads_df = union_all(
        df.agg(F.max(LOAD_TIME_COLUMN).alias("newest")).withColumn(
            "table_name", F.lit(name)
        )
        for name, df in tables.items()
    )
    age_micros = to_epoch_micros(checked_at) - F.unix_micros("newest")
    return latest_loads_df.select(
        "table_name",
        utc_timestamp("newest").alias("newest_load"),
        floor_div(age_micros, 1_000_000).alias("age_seconds"),
        F.when(age_micros <= warn_after // timedelta(microseconds=1), "pass")
        .otherwise("warn")
        .alias("status"),
    )
