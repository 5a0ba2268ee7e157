"""String normalization, regex extraction and strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorlake.functions import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def sql_literal(value: str | float) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def normalize_name(col: ColumnOrName) -> Column:
    """Trim and lowercase a name for comparison."""
    return F.lower(F.trim(col))


def blank_to_null(col: ColumnOrName) -> Column:
    return F.nullif(as_column(col), F.lit(""))


def regexp_extract_or_null(col: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, returning null if it is empty or nothing matches."""
    return blank_to_null(F.regexp_extract(col, pattern, group))


def split_and_trim(col: ColumnOrName) -> Column:
    """Split a comma-separated string such as ',a, b,' into an array of trimmed items."""
    return F.split(F.trim(col), " *, *")


def distinct_list_items(col: ColumnOrName) -> Column:
    """Return the distinct non-empty items of a comma-separated string."""
    return F.array_distinct(F.array_remove(split_and_trim(col), ""))


def parse_json_object(col: ColumnOrName, fields_ddl: str) -> Column:
    """Parse `col` into `struct<fields_ddl>`, returning null unless it is exactly one complete JSON object.

    On its own, `from_json` ignores content after the first value and returns partial results for
    malformed documents. Wrapping the input in an envelope with a trailing sentinel detects both cases.
    In a well-formed document, a value of the wrong type becomes null without affecting other fields.
    """
    col = as_column(col)
    envelope = F.from_json(
        F.concat(
            F.lit('{"envelope_values":['), col, F.lit(',{"envelope_closed":true}]}')
        ),
        f"envelope_values array<struct<{fields_ddl}, envelope_closed boolean>>, flawed string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed["envelope_values"]
        is_complete = (F.array_size(values) == 2) & F.get(values, 1)["envelope_closed"]
        is_well_formed = parsed["flawed"].isNull() | F.try_parse_json(col).isNotNull()
        return F.when(
            is_complete & is_well_formed, F.get(values, 0).dropFields("envelope_closed")
        )

    # Bind the envelope to a lambda variable so it is not reparsed for each reference.
    return F.get(F.transform(F.array(envelope), unwrap), 0)
