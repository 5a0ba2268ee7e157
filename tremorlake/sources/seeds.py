"""Manually maintained lookup tables (seeds): magnitude types and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.session import create_small_df
from tremorlake.sources.schemas import (
    COUNTRIES_SCHEMA,
    MAGNITUDE_TYPE_WIDTHS,
    MAGNITUDE_TYPES_SCHEMA,
    to_ddl,
)
from tremorlake.sources.warehouse import Warehouse

# Magnitude type codes commonly used in seismology, mapped to their descriptions.
STANDARD_MAGNITUDE_TYPES = {
    "mww": "moment W-phase",
    "mwc": "centroid",
    "mwb": "body wave",
    "mwr": "regional",
    "ms20": "20-second surface wave",
    "ms": "20-second surface wave",
    "mb": "short-period body wave",
    "mfa": "felt-area magnitude",
    "ml": "local",
    "mb_lg": "short-period surface wave",
    "mlg": "short-period surface wave",
    "md": "duration",
    "mi": "integrated p-wave",
    "mwp": "integrated p-wave",
    "me": "energy",
    "finite fault": "modelling",
    "mint": "intensity magnitude",
    "mw": "moment",
}

# RFC 4180, preserving surrounding whitespace. An unquoted empty field is null; a quoted one is an empty string.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_standard_magnitude_types(spark: SparkSession) -> DataFrame:
    return create_small_df(
        spark, STANDARD_MAGNITUDE_TYPES.items(), to_ddl(MAGNITUDE_TYPES_SCHEMA)
    )


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """Read the recognised countries from a `*.parquet` path, or from a text file with one name per line."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(to_ddl(COUNTRIES_SCHEMA)).parquet(path)
    return (
        spark.read.text(path)
        .selectExpr("trim(value) AS country_name")
        .where("country_name != ''")
    )


def export_seed(magnitude_types_df: DataFrame, output_dir: str) -> None:
    """Write the magnitude type lookup (a few dozen rows) as a single CSV file in a new directory."""
    magnitude_types_df.select(*MAGNITUDE_TYPES_SCHEMA).coalesce(1).write.options(
        **_CSV_OPTIONS
    ).csv(output_dir)


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read the magnitude type seed CSV, failing on a header mismatch or malformed record."""
    # Override the default nullValue (an empty string) so that quoted empty fields are not read as null.
    reader = spark.read.schema(to_ddl(MAGNITUDE_TYPES_SCHEMA)).option("nullValue", "\0")
    return reader.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path)


def load_seed(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the magnitude type lookup with the seed file, raising ValueError if it contains nulls.

    Returns the stored rows with a `within_limits` flag for whether they fit the declared column lengths.
    """
    seed_df = read_seed(warehouse.spark, path)
    if not seed_df.where(
        " OR ".join(f"{name} IS NULL" for name in MAGNITUDE_TYPES_SCHEMA)
    ).isEmpty():
        raise ValueError(f"{path} has a row without a code or without a description.")
    stored_df = (
        warehouse.table("staging", "magnitude_types", MAGNITUDE_TYPES_SCHEMA)
        .replace(seed_df)
        .rows
    )
    within_limits_sql = " AND ".join(
        f"length({name}) <= {max_length}"
        for name, max_length in MAGNITUDE_TYPE_WIDTHS.items()
    )
    return stored_df.withColumn("within_limits", F.expr(within_limits_sql))
