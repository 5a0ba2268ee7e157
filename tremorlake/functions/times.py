"""Conversions between epoch milliseconds, UTC TIMESTAMP_NTZ values, dates and timezone-aware timestamps.

`date_format`, `date_trunc` and `timestamp_diff` convert TIMESTAMP_NTZ values through the session time zone,
which shifts times that fall in a daylight-saving gap. These functions use exact arithmetic instead.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorlake.functions import ColumnOrName, as_column

SECOND_MS = 1000
HOUR_MS = 3600 * SECOND_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1)
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer floor division, so that times before 1970 are bucketed correctly."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def epoch_ms_to_timestamp(epoch_ms: ColumnOrName) -> Column:
    return F.timestamp_add("MILLISECOND", as_column(epoch_ms), F.expr(_EPOCH_SQL))


def epoch_ms_to_date(epoch_ms: ColumnOrName) -> Column:
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def timestamp_to_epoch_ms(timestamp: ColumnOrName) -> Column:
    seconds = (as_column(timestamp) - F.expr(_EPOCH_SQL)).cast("decimal(18, 6)")
    return F.floor(seconds * SECOND_MS).cast("bigint")


def utc_timestamp(instant: ColumnOrName) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_SQL))


def utc_date(instant: ColumnOrName) -> Column:
    return epoch_ms_to_date(F.unix_millis(instant))


def utc_now() -> Column:
    return utc_timestamp(F.current_timestamp())


def year_month(date: ColumnOrName) -> Column:
    """Format a date as year and month, e.g. '2026-03'."""
    return F.substring(as_column(date).cast("string"), 1, 7)


def iso_seconds(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 with second precision, e.g. '2026-03-04T05:06:07'."""
    return F.translate(
        F.substring(as_column(timestamp).cast("string"), 1, 19), " ", "T"
    )


def to_epoch_micros(dt: datetime) -> int:
    """Convert a Python datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return (dt - _EPOCH) // timedelta(microseconds=1)


def to_epoch_ms(dt: datetime) -> int:
    return to_epoch_micros(dt) // 1000


def from_epoch_ms(epoch_ms: int) -> datetime:
    return _EPOCH + timedelta(milliseconds=epoch_ms)
