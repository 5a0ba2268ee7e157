"""Tests for the quarantine tables and the freshness threshold."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import LOADED_AT, make_df, quake, sorted_tuples
from tremorlake.quality.feed import quarantine_responses
from tremorlake.quality.raw import violated_rules, freshness, quarantine_rows
from tremorlake.sources.inputs import read_input
from tremorlake.sources.schemas import RESPONSES_SCHEMA


def test_union_of_clean_and_quarantined_rows_equals_raw_table(
    spark, warehouse, odd_dir
):
    raw_df = read_input(spark, odd_dir, "quake_raw")
    quarantined_df = quarantine_rows(warehouse, raw_df)
    clean_df = warehouse.clean_rows.read()
    assert sorted_tuples(clean_df.select(violated_rules()).distinct()) == [("",)]
    assert sorted_tuples(
        clean_df.unionByName(quarantined_df.drop("reasons"))
    ) == sorted_tuples(raw_df)


def test_each_response_is_stored_unchanged_as_accepted_or_quarantined(
    spark, warehouse, odd_dir
):
    responses_df = read_input(spark, odd_dir, "feed_responses")
    quarantine_responses(warehouse, responses_df)
    accepted_df, quarantined_df = (
        warehouse.table("raw", f"{status}_responses").read()
        for status in ("accepted", "quarantined")
    )
    assert {row.verdict for row in accepted_df.collect()} == {"ok", "empty"}
    assert {row.verdict for row in quarantined_df.collect()} == {
        "no_response",
        "http_error",
        "bad_body",
    }
    assert sorted_tuples(
        accepted_df.unionByName(quarantined_df), *RESPONSES_SCHEMA
    ) == sorted_tuples(responses_df)


@pytest.mark.parametrize(
    ("age", "seconds", "status"),
    [
        (timedelta(days=1), 86400, "pass"),
        (timedelta(1, 0, 1), 86400, "warn"),
        (timedelta(microseconds=-1), -1, "pass"),
    ],
)
def test_freshness_warns_when_age_exceeds_one_day(spark, age, seconds, status):
    result_df = freshness({"main": make_df(spark, [quake("a")])}, LOADED_AT + age)
    assert sorted_tuples(result_df, "age_seconds", "status") == [(seconds, status)]
