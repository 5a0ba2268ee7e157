"""Check that sketch estimates stay within their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.support import latest_events, read_rows
from tremorlake.functions.attributes import MAGNITUDE_BANDS
from tremorlake.functions.times import from_epoch_ms
from tremorlake.ingest.queries import approx_known_id_screen
from tremorlake.reports import queries, sketches


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, data_dir):
    rows_by_month = defaultdict(list)
    for row in read_rows(data_dir):
        rows_by_month["all"].append(row)
        rows_by_month[
            "unknown" if row["time"] is None else f"{from_epoch_ms(row['time']):%Y-%m}"
        ].append(row)
    result = queries.approx_distinct_places(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (month, len(rows)) for month, rows in rows_by_month.items()
    )
    for month, _, *estimates in result:
        exact_counts = [
            len({row[column] for row in rows_by_month[month]} - {None})
            for column in ("id", "place")
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_depth_quantiles(spark, data_dir):
    depths_by_band = defaultdict(list)
    for event in latest_events(read_rows(data_dir)):
        candidate_bands = [None] + [
            band
            for band, min_mag in MAGNITUDE_BANDS.items()
            if (event["mag"] or 0) >= min_mag
        ]
        if event["depth"] is not None:
            depths_by_band[candidate_bands[-1]].append(event["depth"])
    result = queries.approx_depth_quantiles(spark, data_dir).collect()
    assert len(result) == 4 * len(depths_by_band)
    for band, percentile, event_count, estimate in result:
        assert event_count == len(depths_by_band[band])
        assert estimate in depths_by_band[band]
        assert (
            sum(depth < estimate for depth in depths_by_band[band])
            <= (percentile + 0.5) / 100 * event_count
        )
        assert (
            sum(depth <= estimate for depth in depths_by_band[band])
            >= (percentile - 0.5) / 100 * event_count
        )


def assert_heavy_hitters(result_df, places):
    exact_counts = Counter(place for place in places if place is not None)
    total = exact_counts.total()
    rows = result_df.collect()
    assert {
        place for place, count in exact_counts.items() if count >= 0.004 * total
    } <= {row.place for row in rows}
    for place, estimate, total_rows in rows:
        assert total_rows == total
        assert (
            exact_counts[place] >= 0.002 * total >= abs(estimate - exact_counts[place])
        )


def test_frequent_places(spark, data_dir):
    assert_heavy_hitters(
        queries.approx_frequent_places(spark, data_dir),
        [row["place"] for row in read_rows(data_dir)],
    )


def test_frequent_places_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        "string(if(id % 250 < 20, id % 250, id)) AS place"
    )
    assert_heavy_hitters(
        sketches.estimate_frequent_places(df), df.toArrow()["place"].to_pylist()
    )


def test_known_id_screen(spark, data_dir):
    known_ids = {row["id"] for row in read_rows(data_dir)}
    landing_counts = Counter(
        row["id"]
        for row in read_rows(data_dir, "quake_landing")
        if row["id"] is not None
    )
    result = approx_known_id_screen(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(landing_counts.items())
    assert all(row.maybe_known for row in result if row.id in known_ids)
    false_positive_flags = [
        row.maybe_known for row in result if row.id not in known_ids
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5
