"""Tests for the feed and lookup table readers."""

from __future__ import annotations

from urllib.parse import parse_qs, urlsplit

import pytest

from tests.support import T0, feature, make_df, response, sorted_tuples
from tremorlake.functions.times import DAY_MS
from tremorlake.sources import feed, seeds
from tremorlake.sources.service import EventService, http_client

HEADER = "magnitude_type_code,magnitude_type_desc\n"


def test_feed_files_and_archived_responses_flatten_to_same_rows(spark, tmp_path):
    # The second document is deliberately truncated.
    valid_response = response(
        1, feature("a", place="Avo\n"), {"id": "b", "geometry": {"coordinates": [1.5]}}
    )
    responses = [
        valid_response,
        response(2, body=valid_response["body"][:-2]),
        response(3),
    ]
    for record in responses:
        (tmp_path / f"{record['response_id']}.json").write_text(
            record["body"].replace(", ", ",\n")
        )
    columns = ("feature_index", "id", "place", "longitude", "depth")
    file_rows = sorted_tuples(
        feed.flatten_feed(feed.read_feed_files(spark, str(tmp_path))), *columns
    )
    assert file_rows == [(0, "a", "Avo\n", 20.0, 30.0), (1, "b", None, 1.5, None)]
    assert file_rows == sorted_tuples(
        feed.flatten_feed(make_df(spark, responses, "feed_responses")), *columns
    )


def test_requests_cover_time_range_without_gaps_or_overlap(spark):
    requests_df = EventService(
        "https://quakes.example/query", slice_ms=DAY_MS
    ).requests(spark, T0, T0 + DAY_MS, 5)
    common_params = {"format": ["geojson"], "minmagnitude": ["5"]}
    assert [parse_qs(urlsplit(url).query) for (url,) in sorted_tuples(requests_df)] == [
        common_params
        | {
            "starttime": ["2026-06-01T00:00:00"],
            "endtime": ["2026-06-01T23:59:59.999"],
        },
        common_params | {"starttime": ["2026-06-02T00:00:00"]},
    ]


def test_request_without_response_has_no_status(tmp_path):
    status, text = http_client()((tmp_path / "missing.json").as_uri())
    assert status is None
    assert "missing.json" in text


def test_standard_seed_round_trips_and_reloads_idempotently(spark, warehouse, tmp_path):
    path = str(tmp_path / "seed")
    seeds.export_seed(seeds.create_standard_magnitude_types(spark), path)
    expected = sorted(
        (code, description, True)
        for code, description in seeds.STANDARD_MAGNITUDE_TYPES.items()
    )
    assert len(expected) == 18
    assert (
        sorted_tuples(seeds.load_seed(warehouse, path))
        == sorted_tuples(seeds.load_seed(warehouse, path))
        == expected
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (HEADER + "ml,\n", "without a description"),
        (HEADER + "ml,a,b\n", "bad.csv"),
        ("code,text\nml,a\n", "bad.csv"),
    ],
)
def test_invalid_seed_leaves_existing_table_unchanged(
    warehouse, tmp_path, text, complaint
):
    (tmp_path / "good.csv").write_text(HEADER.upper() + 'mw,""\n')
    (tmp_path / "bad.csv").write_text(text)
    seeds.load_seed(warehouse, str(tmp_path / "good.csv"))
    with pytest.raises(Exception, match=complaint):
        seeds.load_seed(warehouse, str(tmp_path / "bad.csv"))
    assert sorted_tuples(warehouse.table("staging", "magnitude_types").read()) == [
        ("mw", "")
    ]
