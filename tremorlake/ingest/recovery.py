"""Failure injection: interrupt a load after each write to check that the next attempt recovers."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.ingest.load import load_batch
from tremorlake.sources.warehouse import Warehouse

FAILURE_POINTS = ("landing", "main", None)


class InjectedLoadError(RuntimeError):
    """Raised deliberately to simulate a load failure."""


def _inject_failure(stop: str | None, written: str) -> None:
    if written == stop:
        raise InjectedLoadError(f"Stopped after writing the {written} table.")


def simulate_restarts(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Load `batch_df` three times: fail after the landing write, fail after the main write, then complete.

    Attempts share no state other than the stored tables. Returns each attempt's audit row with the
    main table's row count after that attempt.
    """
    main_row_counts = []
    for failure_point in FAILURE_POINTS:
        with suppress(InjectedLoadError):
            load_batch(
                warehouse, batch_df, after_write=partial(_inject_failure, failure_point)
            )
        main_row_counts.append(warehouse.main.read().count())
    audit_df = warehouse.audit.read()
    attempt_number = (
        F.col("load_id") - audit_df.agg(F.max("load_id")).scalar() + len(FAILURE_POINTS)
    )
    return (
        audit_df.withColumn("attempt", attempt_number)
        .where("attempt >= 1")
        .select(
            F.col("attempt").cast("int"),
            "status",
            "new_rows_ingested",
            "last_updated_time",
        )
        .withColumn(
            "main_rows",
            F.element_at(F.lit(main_row_counts), F.col("attempt")).cast("bigint"),
        )
    )
