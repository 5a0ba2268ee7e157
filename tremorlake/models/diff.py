"""Row-level diff between two builds of the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.keys import KEY_ATTRIBUTES
from tremorlake.models.marts import AUDIT_COLUMNS, MARTS, REFRESH_COLUMNS
from tremorlake.models.presentation import read_mart
from tremorlake.operators.joins import union_all
from tremorlake.sources.warehouse import Warehouse

# Skip the date dimension, which is identical in every build.
COMPARED_MARTS = tuple(name for name, mart in MARTS.items() if mart.parents)


def diff_marts(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Return (model, row_key, change, changed_columns) for each row that was 'added', 'removed' or 'changed'.

    Rows are matched on their natural key using null-safe equality. Audit and refresh columns are ignored.
    """
    return union_all(_diff_mart(name, old[name], new[name]) for name in COMPARED_MARTS)


def diff_warehouses(old: Warehouse, new: Warehouse) -> DataFrame:
    """Run `diff_marts` on two stored builds, such as two environments, without modifying either."""
    return diff_marts(
        *(
            {name: read_mart(warehouse, name) for name in COMPARED_MARTS}
            for warehouse in (old, new)
        )
    )


def _diff_mart(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    key = MARTS[name].key
    columns = sorted(old.drop(*AUDIT_COLUMNS, *REFRESH_COLUMNS).columns)
    join_key = F.struct(*KEY_ATTRIBUTES[key]).alias("identity")
    before = old.select(join_key, F.struct(*columns).alias("old"))
    after = new.select(join_key, F.struct(*columns))
    column_diff_sql = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, '{column}')" for column in columns
    )
    return (
        before.join(after.toDF("identity", "new"), "identity", "full")
        .where("NOT old <=> new")
        .selectExpr(
            f"'{name}' AS model",
            f"coalesce(new.{key}, old.{key}) AS row_key",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"if(change = 'changed', concat_ws(',', {column_diff_sql}), NULL) AS changed_columns",
        )
    )
