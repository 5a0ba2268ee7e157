"""Deduplication of raw rows to the latest record per event or other grouping key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tremorlake.operators.latest import latest_rows_mostly_unique, latest_rows

# Rows that tie on all three columns are duplicates, so this ordering is deterministic.
RECENCY_COLUMNS = ("time", "updated", "id")


def current_events(raw: DataFrame, *, wide: bool = False) -> DataFrame:
    """Return the latest raw record per event, the source of each fact row. Null ids count as one event.

    Set `wide` when keeping most columns. It returns the same rows, with more scans but a much smaller shuffle.
    """
    order_by = ("time", "updated")
    return (
        latest_rows_mostly_unique(raw, "id", order_by)
        if wide
        else latest_rows(raw, ["id"], order_by)
    )


def current_events_with_id(raw: DataFrame, *, wide: bool = False) -> DataFrame:
    return current_events(raw.where("id IS NOT NULL"), wide=wide)


def current_places(df: DataFrame) -> DataFrame:
    """Return the latest record for each place string. Nulls count as one place."""
    return latest_rows(df, ["place"], RECENCY_COLUMNS)
