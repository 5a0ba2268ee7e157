"""Write marts and expose them to analysts as catalog views.

Each view selects from its mart's catalog table, which points to the mart's current directory.
Publishing a rebuilt mart updates the table location, so readers switch to the new data atomically.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorlake.functions.attributes import decode
from tremorlake.functions.text import sql_literal
from tremorlake.models.marts import AUDIT_COLUMNS, MARTS, REFRESH_COLUMNS
from tremorlake.operators.joins import union_all
from tremorlake.session import run_concurrently, create_small_df
from tremorlake.sources.tables import WriteResult
from tremorlake.sources.warehouse import Warehouse


def view_name(mart: str) -> str:
    return f"{mart}_view"


def read_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the mart's current rows."""
    stored_df = warehouse.table("marts", name).read()
    upsert_spec = MARTS[name].upserts
    return upsert_spec.current(stored_df) if upsert_spec else stored_df


def store_mart(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite the mart's table and return its rows. If already published, its view reflects the new data."""
    return _replace_mart(warehouse, name, rows).rows


def extend_mart(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Like `store_mart`, but append `rows`, treating them as change records if the mart uses upserts."""
    table = warehouse.table("marts", name)
    spec = MARTS[name].upserts
    return _refresh_view_if_published(
        warehouse, name, spec.append(table, rows) if spec else table.append(rows)
    ).rows


def write_marts(
    warehouse: Warehouse, marts: Mapping[str, DataFrame]
) -> dict[str, WriteResult]:
    """Overwrite the marts concurrently, as in `store_mart`, and return each one's rows and row count."""
    write_tasks = {
        name: partial(_replace_mart, warehouse, name, df) for name, df in marts.items()
    }
    return run_concurrently(warehouse.spark, write_tasks)


def store_marts(
    warehouse: Warehouse, marts: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    return {name: result.rows for name, result in write_marts(warehouse, marts).items()}


def publish_views(
    warehouse: Warehouse, stored_marts: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Create or replace the views of the given stored marts, and return them by view name."""
    for layer in ("marts", "presentation"):
        location = sql_literal(warehouse.folder(layer, ""))
        warehouse.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {warehouse.database(layer)} LOCATION {location}"
        )
    views = {}
    for name, df in stored_marts.items():
        table = _register_catalog_table(warehouse, name, df.schema)
        view = f"{warehouse.database('presentation')}.{view_name(name)}"
        columns = ", ".join(
            column
            for column in df.columns
            if column not in AUDIT_COLUMNS + REFRESH_COLUMNS
        )
        source_sql = (
            f"({MARTS[name].upserts.current_sql(table)})"
            if MARTS[name].upserts
            else table
        )
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {source_sql}"
        )
        views[view_name(name)] = warehouse.spark.table(view)
    return views


def open_views(warehouse: Warehouse) -> dict[str, str]:
    """Switch the session to the presentation database, publishing the views first if it doesn't exist.

    Storage determines what the views show: a mart blocked by a release never becomes its table's current version.
    Returns the path of the current version for each mart that has one.
    """
    catalog = warehouse.spark.catalog
    database = warehouse.database("presentation")
    tables = {
        name: table
        for name in MARTS
        if (table := warehouse.table("marts", name)).exists()
    }
    if not catalog.databaseExists(database):
        publish_views(warehouse, {name: table.read() for name, table in tables.items()})
    catalog.setCurrentDatabase(database)
    return {name: table.location.path for name, table in tables.items()}


def describe_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each view: column names, row count, distinct key count, and number of rows containing nulls."""
    key_by_view = {view_name(name): mart.key for name, mart in MARTS.items()}
    columns_by_view = {
        name: ",".join(sorted(map(str.lower, view.columns)))
        for name, view in views.items()
    }
    combined_df = union_all(
        view.selectExpr(
            f"'{name}' AS view_name",
            f"CAST({key_by_view[name]} AS string) AS key",
            " OR ".join(f"{column} IS NULL" for column in view.columns)
            + " AS incomplete",
        )
        for name, view in views.items()
    )
    view_names_df = create_small_df(
        combined_df.sparkSession, [(name,) for name in views], "view_name string"
    )
    return (
        union_all([combined_df, view_names_df])
        .groupBy("view_name")
        .agg(
            decode("view_name", columns_by_view).alias("column_names"),
            F.count("incomplete").alias("row_count"),
            F.count_distinct("key").alias("distinct_keys"),
            F.count_if("incomplete").alias("incomplete_rows"),
        )
    )


def _replace_mart(warehouse: Warehouse, name: str, rows: DataFrame) -> WriteResult:
    return _refresh_view_if_published(
        warehouse, name, warehouse.table("marts", name).replace(rows)
    )


def _refresh_view_if_published(
    warehouse: Warehouse, name: str, result: WriteResult
) -> WriteResult:
    if warehouse.spark.catalog.tableExists(f"{warehouse.database('marts')}.{name}"):
        _register_catalog_table(warehouse, name, result.rows.schema)
    return result


def _register_catalog_table(warehouse: Warehouse, name: str, schema: StructType) -> str:
    spark = warehouse.spark
    table = f"{warehouse.database('marts')}.{name}"
    location = sql_literal(warehouse.table("marts", name).location.path)
    if not spark.catalog.tableExists(table):
        storage_clause = (
            f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {location}"
        )
        spark.sql(f"CREATE TABLE {table} ({schema.toDDL()}) {storage_clause}")
        return table
    existing_columns = spark.table(table).columns
    if new_fields := [field for field in schema if field.name not in existing_columns]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})")
    spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
    return table
