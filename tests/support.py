"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.times import to_epoch_ms
from tremorlake.operators.skew import TASK_ROWS_SETTING
from tremorlake.places.gazetteer import PlaceDescriber, gazetteer
from tremorlake.session import create_small_df
from tremorlake.sources.schemas import INPUT_SCHEMAS, to_ddl
from tremorlake.sources.seeds import create_standard_magnitude_types

T0 = to_epoch_ms(datetime(2026, 6, 1))
LOADED_AT = datetime(2026, 12, 1, 3, tzinfo=UTC)

# Force large-table query plans on small inputs: treat every group as skewed and disable automatic broadcast joins.
LARGE_SCALE_CONF = {TASK_ROWS_SETTING: 20, "spark.sql.autoBroadcastJoinThreshold": -1}

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def quake(id: str | None, **changes) -> dict:
    """Build a synthetic raw row whose default values pass all data quality checks."""
    return {
        "id": id,
        "mag": 5.5,
        "place": "12 km NNE of Avo, Bel",
        "time": T0,
        "updated": T0 + 1000,
        "url": "https://quakes.example/event",
        "detail": "https://quakes.example/detail",
        "status": "reviewed",
        "tsunami": 0,
        "net": "aa",
        "magtype": "mw",
        "type": "earthquake",
        "longitude": 20.0,
        "latitude": 10.0,
        "depth": 30.0,
        "dwh_create_timestamp": LOADED_AT,
        **changes,
    }


def feature(
    id: str | None, time: int | None = T0, mag: float | None = 5.5, **properties
) -> dict:
    return {
        "id": id,
        "properties": {"time": time, "mag": mag, **properties},
        "geometry": {"coordinates": [20, 10, 30]},
    }


def response(response_id: int, *features: dict, day: int = 1, **changes) -> dict:
    body = json.dumps({"type": "FeatureCollection", "features": features})
    fetched_at = datetime(2026, 12, day, 1)
    return {
        "response_id": response_id,
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": body,
        **changes,
    }


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], table: str = "quake_raw"
) -> DataFrame:
    columns = INPUT_SCHEMAS[table]
    return create_small_df(
        spark, [[row.get(name) for name in columns] for row in rows], to_ddl(columns)
    )


def make_lookups(spark: SparkSession) -> tuple[DataFrame, PlaceDescriber]:
    """Return the standard magnitude types and a gazetteer containing only the country 'Bel'."""
    return create_standard_magnitude_types(spark), gazetteer(
        make_df(spark, [{"country_name": "Bel"}], "countries")
    )


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted its rows."""

    def yield_then_fail_once(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("Lost on purpose.")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def data_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a local folder."""
    files = Path(str(folder).removeprefix("file:")).rglob("*.parquet")
    return {path: path.stat().st_mtime_ns for path in files}


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_input_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for table in INPUT_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_rows(data_dir: str, table: str = "quake_raw") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def latest_events(rows: Iterable[dict]) -> list[dict]:
    """Return the latest row for each non-null id by `time`, breaking ties by `updated`."""
    oldest_first = sorted(
        rows, key=lambda row: _sort_key((row["time"], row["updated"]))
    )
    return list(
        {row["id"]: row for row in oldest_first if row["id"] is not None}.values()
    )


def is_on_globe(row: Mapping) -> bool:
    latitude = row["latitude"]
    longitude = row["longitude"]
    return (
        latitude is not None
        and longitude is not None
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free plan and return the number of rows its scan outputs before filtering."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute a plan with AQE disabled and return the total shuffle bytes written."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.toArrow()
    nodes = [df._jdf.queryExecution().executedPlan()]
    bytes_written = 0
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            bytes_written += node.metrics().apply("shuffleBytesWritten").value()
    return bytes_written


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    )


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only `columns` if given."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = sorted_tuples(actual_df)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    result = connection.execute(sql)
    assert actual_df.columns == [column[0] for column in result.description]
    assert_same_rows(actual_df, result.fetchall())
