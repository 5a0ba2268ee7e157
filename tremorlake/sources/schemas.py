"""Explicit schemas for the input tables. Readers never rely on schema inference."""

from __future__ import annotations

from collections.abc import Mapping

# Feed feature properties, keyed by source field name, in raw table column order.
FEED_PROPERTIES = {
    "mag": "double",
    "place": "string",
    "time": "bigint",
    "updated": "bigint",
    "tz": "int",
    "url": "string",
    "detail": "string",
    "felt": "int",
    "cdi": "double",
    "mmi": "double",
    "alert": "string",
    "status": "string",
    "tsunami": "int",
    "sig": "int",
    "net": "string",
    "code": "string",
    "ids": "string",
    "sources": "string",
    "types": "string",
    "nst": "int",
    "dmin": "double",
    "rms": "double",
    "gap": "double",
    "magType": "string",
    "type": "string",
    "title": "string",
}
# Column names for a feature's coordinates, in array order.
COORDINATES = ("longitude", "latitude", "depth")

# Declared maximum lengths, in characters, of the string columns in the raw and lookup tables.
RAW_WIDTHS = {
    "id": 50,
    "place": 256,
    "url": 512,
    "detail": 512,
    "alert": 10,
    "status": 20,
    "net": 10,
    "code": 50,
    "ids": 256,
    "sources": 256,
    "types": 512,
    "magtype": 10,
    "type": 20,
    "title": 256,
}
MAGNITUDE_TYPE_WIDTHS = {"magnitude_type_code": 20, "magnitude_type_desc": 100}

LOAD_TIME_COLUMN = "dwh_create_timestamp"

EVENT_SCHEMA = {
    "id": "string",
    **{name.lower(): data_type for name, data_type in FEED_PROPERTIES.items()},
    **dict.fromkeys(COORDINATES, "double"),
}
RAW_SCHEMA = {**EVENT_SCHEMA, LOAD_TIME_COLUMN: "timestamp"}
# The raw schema plus lineage columns: the source response and the feature's index within it.
RAW_WITH_LINEAGE_SCHEMA = {
    "response_id": "bigint",
    "feature_index": "int",
    **RAW_SCHEMA,
}
RESPONSES_SCHEMA = {
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
AUDIT_SCHEMA = {
    "load_id": "bigint",
    "job_id": "string",
    "source_name": "string",
    "last_query_time": "timestamp_ntz",
    "last_updated_time": "timestamp_ntz",
    "new_rows_ingested": "bigint",
    "status": "string",
    "error_message": "string",
}
PLACE_REPLIES_SCHEMA = {"reply_id": "bigint", "place": "string", "reply": "string"}
MAGNITUDE_TYPES_SCHEMA = {
    "magnitude_type_code": "string",
    "magnitude_type_desc": "string",
}
COUNTRIES_SCHEMA = {"country_name": "string"}

INPUT_SCHEMAS = {
    "quake_raw": RAW_SCHEMA,
    "quake_landing": RAW_SCHEMA,
    "feed_responses": RESPONSES_SCHEMA,
    "ingest_audit": AUDIT_SCHEMA,
    "place_replies": PLACE_REPLIES_SCHEMA,
    "magnitude_types": MAGNITUDE_TYPES_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
