"""Enforce the string column widths declared by the raw tables. Values are never truncated."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.sources.schemas import RAW_WIDTHS
from tremorlake.sources.warehouse import Warehouse

# How to handle rows that exceed a column width: load them, reject the batch, or quarantine them and load the rest.
OverflowPolicy = Literal["keep", "refuse", "set_aside"]

_EXCEEDS_WIDTH_SQL = f"({' OR '.join(f'length({name}) > {width}' for name, width in RAW_WIDTHS.items())}) IS TRUE"
_FEATURE_KEY = ["response_id", "feature_index"]


@dataclass(frozen=True)
class WidthCheckResult:
    batch_rows: int
    too_long_rows: int


class BatchRejectedError(ValueError):
    """Raised when an entire batch is rejected because a value exceeds its column width."""

    def __init__(self, widths: WidthCheckResult):
        super().__init__(
            f"{widths.too_long_rows} of {widths.batch_rows} rows hold a text too long for its column."
        )
        self.widths = widths


def enforce_column_widths(
    warehouse: Warehouse, batch_df: DataFrame, overflow_policy: OverflowPolicy
) -> tuple[DataFrame, WidthCheckResult | None]:
    """Return the flattened features to load and the width check result (None if widths are not enforced)."""
    if overflow_policy == "keep":
        return batch_df, None
    width_check = WidthCheckResult(
        *batch_df.agg(F.count("*"), F.count_if(F.expr(_EXCEEDS_WIDTH_SQL))).first()
    )
    if width_check.too_long_rows and overflow_policy == "refuse":
        raise BatchRejectedError(width_check)
    if width_check.too_long_rows:
        table = warehouse.overlong_rows
        table.append(
            batch_df.where(_EXCEEDS_WIDTH_SQL).join(
                table.read().select(*_FEATURE_KEY), _FEATURE_KEY, "left_anti"
            )
        )
    return batch_df.where(~F.expr(_EXCEEDS_WIDTH_SQL)), width_check
