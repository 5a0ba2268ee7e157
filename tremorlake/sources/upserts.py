"""Merge-on-read upserts for tables with one current row per key.

An update is a full row with `IS_UPDATE_COLUMN` set that supersedes older rows with the same key, so a batch only
appends its own rows. Readers anti-join the table against just the updates, and Parquet skips files that have none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.sources.tables import BASE, Table, WriteResult

IS_UPDATE_COLUMN = "dwh_is_update"


@dataclass(frozen=True)
class UpsertSpec:
    """Defines the current row per `key` as the one with the highest `recency` values. Null is a valid key."""

    key: str
    recency: tuple[str, ...]

    def version(self, prefix: str = "") -> str:
        """Return a SQL expression that orders the rows of a key by recency. Nulls sort first."""
        return (
            f"struct({', '.join(f'{prefix}{name} AS {name}' for name in self.recency)})"
        )

    def current_sql(self, table: str) -> str:
        latest_updates_sql = f"SELECT {self.key} AS updated_key, max({self.version()}) AS newest FROM {table} WHERE {IS_UPDATE_COLUMN}"
        superseded_condition = (
            f"{self.key} <=> updated_key AND {self.version()} < newest"
        )
        return f"SELECT * FROM {table} LEFT ANTI JOIN ({latest_updates_sql} GROUP BY 1) ON {superseded_condition}"

    def current(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.sparkSession.sql(
            self.current_sql("{stored}"), stored=stored_df
        )

    def append(self, table: Table, changes_df: DataFrame) -> WriteResult:
        """Append inserts and updates. Once the table has doubled in size, rewrite it without superseded rows."""
        write_result = table.append(changes_df)
        if write_result.count and table.location.size() > 2 * table.part(BASE).size():
            current_df = self.current(table.read()).withColumn(
                IS_UPDATE_COLUMN, F.lit(False)
            )
            table.replace(current_df.sortWithinPartitions(self.key))
        return write_result
