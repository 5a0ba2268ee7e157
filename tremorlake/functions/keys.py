"""Hash-based surrogate keys for the star schema.

The fact table and its dimensions hash the same attributes with the same function, so building the
fact table requires no joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorlake.functions import ColumnOrName, as_column

# Null placeholder and field separator for the hash input. Changing either value would
# invalidate keys that are already stored.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
PART_SEPARATOR = "-"

KEY_ATTRIBUTES = {
    "event_key": ("event_id",),
    "location_key": ("location",),
    "event_class_key": ("event_type", "magnitude_type_code", "magnitude_band"),
    "alert_status_key": ("pager_alert_level", "tsunami_flag", "felt_by_human_flag"),
}


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the lowercase hex MD5 hash of the columns. The result is never null."""
    string_cols = [
        F.coalesce(as_column(col).cast("string"), F.lit(NULL_PLACEHOLDER))
        for col in cols
    ]
    return F.md5(F.concat_ws(PART_SEPARATOR, *string_cols))


def named_surrogate_key(name: str) -> Column:
    """Return the surrogate key column `name`, hashed from its natural key columns."""
    return surrogate_key(*KEY_ATTRIBUTES[name]).alias(name)
