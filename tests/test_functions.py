"""Unit tests for column expressions on individual values."""

from __future__ import annotations

from datetime import date, datetime
from hashlib import md5

import pytest

from tests.odd_tables import MALFORMED_BODIES
from tremorlake.functions import attributes, geo, text, times
from tremorlake.functions.keys import NULL_PLACEHOLDER, surrogate_key
from tremorlake.ingest.audit import next_watermark
from tremorlake.places.parsing import clean_region
from tremorlake.session import create_small_df


@pytest.fixture
def gives(spark):
    def assert_results(ddl, expr, cases):
        rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
        results = [
            row[0] for row in create_small_df(spark, rows, ddl).select(expr).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_results


def test_surrogate_key_distinguishes_null_from_empty_string(gives):
    hash_inputs = {
        ("é", 1): "é-1",
        (None, 1): f"{NULL_PLACEHOLDER}-1",
        ("", None): f"-{NULL_PLACEHOLDER}",
    }
    expected_keys = {
        parts: md5(joined.encode()).hexdigest() for parts, joined in hash_inputs.items()
    }
    gives("a string, b int", surrogate_key("a", "b"), expected_keys)


def test_magnitude_bands_include_lower_bound_and_last_band_is_unbounded(gives):
    bands = {
        None: None,
        4.9: None,
        5.0: "Moderate",
        5.999: "Moderate",
        6.0: "Strong",
        7.0: "Major",
        8.0: "Great",
    }
    gives(
        "mag double",
        attributes.magnitude_band(),
        bands | {9.0: "Extreme", 9.5: "Extreme", 12.0: "Extreme"},
    )


def test_alert_rank_and_review_flag_ignore_case_but_not_spaces(gives):
    gives(
        "alert string",
        attributes.alert_rank(),
        {"green": 1, "Yellow": 2, "RED": 4, "red ": None, None: None},
    )
    gives(
        "status string",
        attributes.review_flag(),
        {"Reviewed": "Y", "automatic": "N", "deleted": None, None: None},
    )


def test_hemisphere_is_null_at_equator(gives):
    gives(
        "degrees double",
        attributes.hemisphere("degrees", "N", "S"),
        {0.1: "N", -0.1: "S", 0.0: None, None: None},
    )


def test_epoch_conversions_use_utc_including_pre_1970_and_dst_gap(gives):
    timestamps = [
        datetime(1600, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999000),
        datetime(2026, 3, 8, 2, 30),
    ]
    timestamps_by_ms = {
        times.to_epoch_ms(timestamp): timestamp for timestamp in timestamps
    }
    gives(
        "ms bigint", times.epoch_ms_to_timestamp("ms"), timestamps_by_ms | {None: None}
    )
    gives(
        "ms bigint",
        times.timestamp_to_epoch_ms(times.epoch_ms_to_timestamp("ms")),
        {ms: ms for ms in timestamps_by_ms},
    )
    gives(
        "ms bigint",
        times.epoch_ms_to_date("ms"),
        {-1: date(1969, 12, 31), 0: date(1970, 1, 1)},
    )
    gives(
        "at timestamp_ntz",
        times.iso_seconds("at"),
        {datetime(2026, 3, 8, 2, 30, 1, 999): "2026-03-08T02:30:01"},
    )


def test_watermark_advances_to_next_whole_second(gives):
    gives(
        "ms bigint",
        next_watermark("ms"),
        {1000: 2000, 1999: 2000, -1500: -1000, -1: 0, 0: None, None: None},
    )
    gives("ms bigint", next_watermark("ms", step_ms=0), {1999: 1000})


def test_clean_region_strips_country_and_one_trailing_comma(gives):
    non_null_cases = {
        ("Avo, Bel", "Bel"): "Avo",
        ("Avo,,\t", "Bel"): "Avo,",
        ("Avo", "None"): "Avo",
        ("Avo", ""): "Avo",
    }
    null_cases = dict.fromkeys(
        [("Avo", None), ("None", "None"), ("", "Bel"), (None, "Bel")]
    )
    gives(
        "region string, country string",
        clean_region("region", "country"),
        non_null_cases | null_cases,
    )


def test_list_items_are_trimmed_distinct_and_not_empty(gives):
    gives(
        "list string",
        text.distinct_list_items("list"),
        {" ,a, b ,a,,\tc,": ["a", "b", "\tc"], "": [], None: None},
    )


def test_parse_json_object_accepts_only_a_single_complete_object(gives):
    # The malformed inputs are synthetic test data.
    malformed_bodies = [
        *MALFORMED_BODIES,
        '{"a": 1, "b": [',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": NaN}',
        '{"a": 1}],"b":[1',
    ]
    valid_cases = {
        ' {"a": 1, "b": 2}\n': (1, 2),
        "{}": (None, None),
        '{"a": "one", "b": 2}': (None, 2),
    }
    gives(
        "body string",
        text.parse_json_object("body", "a int, b int"),
        dict.fromkeys(malformed_bodies) | valid_cases,
    )


def test_grid_cell_clamps_at_north_pole_and_wraps_at_antimeridian(gives):
    grid_row, grid_column = geo.grid_cell(4)
    gives("latitude double", grid_row, {90.0: 359, -90.0: -360, -0.01: -1})
    gives("longitude double", grid_column, {180.0: -720, -180.0: -720, 179.99: 719})
