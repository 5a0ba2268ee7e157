"""Validity periods for slowly changing dimensions (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import ColumnOrName, as_column
from tremorlake.functions.times import epoch_ms_to_timestamp
from tremorlake.operators.ordered import lead, ordered_groups, row_number

VALIDITY_COLUMNS = ("row_effective_date", "row_expiry_date")


def open_ended_expiry() -> Column:
    """Return the sentinel expiry timestamp for current rows."""
    return F.expr("TIMESTAMP_NTZ '9999-12-31 00:00:00'")


def expiry(next_start_ms: ColumnOrName) -> Column:
    """Return the timestamp one millisecond before the next version starts, or the open-ended expiry if none."""
    return F.coalesce(
        epoch_ms_to_timestamp(as_column(next_start_ms) - 1), open_ended_expiry()
    )


def validity_columns(
    start_ms: ColumnOrName, next_start_ms: ColumnOrName | None = None
) -> list[Column]:
    """Return the effective and expiry date columns. Without `next_start_ms`, the row is treated as current."""
    expiry_ts = open_ended_expiry() if next_start_ms is None else expiry(next_start_ms)
    return [
        epoch_ms_to_timestamp(start_ms).alias("row_effective_date"),
        expiry_ts.alias("row_expiry_date"),
    ]


def with_validity(
    df: DataFrame, keys: Sequence[str], start_ms: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add `version_no` and the validity columns, ordering each key's versions by `start_ms` with nulls last."""
    return (
        ordered_groups(df, keys, [F.asc_nulls_last(start_ms), *tie_break])
        .scan(version_no=row_number(), _next_start=lead(start_ms))
        .rows()
        .select(*df.columns, "version_no", *validity_columns(start_ms, "_next_start"))
    )
