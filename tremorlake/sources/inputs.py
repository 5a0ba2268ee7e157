"""Readers for input tables stored in a data folder as `<table_name>.parquet`, either a file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.sources.schemas import INPUT_SCHEMAS, to_ddl
from tremorlake.sources.tables import stream_parquet


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return stream_parquet(
        spark, f"{data_dir}/{table_name}.parquet", to_ddl(INPUT_SCHEMAS[table_name])
    )
