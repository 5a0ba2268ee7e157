"""Tests for the fitted models, evaluated on held-out data."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.support import (
    T0,
    latest_events,
    make_df,
    is_on_globe,
    quake,
    read_rows,
    sorted_tuples,
    write_input_tables,
)
from tremorlake.functions.attributes import ALERT_LEVELS
from tremorlake.functions.times import DAY_MS, to_epoch_ms
from tremorlake.learning import (
    alert_level,
    epicentres,
    forecast,
    intensity,
    place_country,
    queries,
)
from tremorlake.models.events import current_events_with_id
from tremorlake.session import create_small_df
from tremorlake.sources.inputs import read_input


def majority_accuracy(
    train: list[tuple], test: list[tuple], default: str | None
) -> float:
    """Return the accuracy of a baseline that predicts the most frequent training label for each key."""
    votes = defaultdict(Counter)
    for key, label in train:
        votes[key][label] += 1
    return np.mean(
        [
            label == (votes[key].most_common(1)[0][0] if votes[key] else default)
            for key, label in test
        ]
    )


def test_alert_model_meets_majority_baseline_per_intensity_bin(spark, sample_dir):
    bins = {
        row["id"]: row["mmi"] and math.floor(row["mmi"])
        for row in latest_events(read_rows(sample_dir))
    }
    result = queries.learn_alert_level(spark, sample_dir).collect()
    train, test = (
        [(bins[row.id], row.label) for row in result if row.split == split]
        for split in ("train", "test")
    )
    assert sorted(row.id for row in result) == sorted(bins)
    assert len(test) >= 500
    accuracy = np.mean(
        [row.predicted == row.label for row in result if row.split == "test"]
    )
    assert accuracy >= majority_accuracy(train, test, "green")


def test_alert_model_learns_non_monotonic_intensity_mapping(spark):
    rng = Random(7)
    test_start_ms = to_epoch_ms(alert_level.TEST_START)
    intensities = [
        None if i % 7 == 0 else round(rng.uniform(1, 10), 2) for i in range(3000)
    ]
    levels = [
        "red" if mmi is None else ALERT_LEVELS[int(mmi) % 3] for mmi in intensities
    ]
    rows = [
        quake(
            str(i),
            mmi=mmi,
            alert=level,
            mag=rng.uniform(5, 8),
            depth=i % 300.0,
            time=test_start_ms - i % 4,
        )
        for i, (mmi, level) in enumerate(zip(intensities, levels, strict=True))
    ]
    held_out = (
        alert_level.predict_alerts(make_df(spark, rows))
        .where("split = 'test'")
        .collect()
    )
    assert np.mean([row.predicted == row.label for row in held_out]) >= 0.98


def test_alert_model_is_fitted_on_training_events_only(spark, odd_dir):
    events_df = current_events_with_id(read_input(spark, odd_dir, "quake_raw"))
    test_start_ms = to_epoch_ms(alert_level.TEST_START)
    extra = [
        quake(f"x{i}", time=test_start_ms, alert=alert, mmi=9.0)
        for i, alert in enumerate(["red", None] * 200)
    ]
    result_df = alert_level.predict_alerts(
        events_df.unionByName(make_df(spark, extra)).repartition(3)
    )
    assert sorted_tuples(result_df.where("id NOT LIKE 'x%'")) == sorted_tuples(
        alert_level.predict_alerts(events_df)
    )


def test_alert_model_uses_magnitude_when_intensity_is_missing(spark):
    train = [
        quake(f"{mag}-{i}", mag=mag, depth=10.0 + i, mmi=mag, alert=alert)
        for mag, alert in ((5.0, "green"), (9.0, "red"))
        for i in range(40)
    ]
    result_df = alert_level.predict_alerts(
        make_df(spark, [*train, quake("great", mag=9.0), quake("mild", mag=5.0)])
    )
    assert sorted_tuples(result_df.where("label IS NULL"), "id", "predicted") == [
        ("great", "red"),
        ("mild", "green"),
    ]


@pytest.mark.parametrize(
    "known", [[(5.0, 10.0), (6.0, 20.0)], [(5.0, 10.0), (6.0, 10.0), (7.0, 10.0)]]
)
def test_intensity_is_not_imputed_when_regression_is_rank_deficient(spark, known):
    rows = [quake(str(mag), mag=mag, depth=depth, mmi=mag) for mag, depth in known] + [
        quake("unknown")
    ]
    imputed = sorted_tuples(
        intensity.impute_intensity(make_df(spark, rows)), "predicted_mmi", "filled_mmi"
    )
    assert imputed == [(None, None), *[(None, mag) for mag, _ in known]]


def test_country_model_is_comparable_to_majority_baseline_per_suffix(spark, sample_dir):
    examples = place_country.build_labelled_examples(
        read_input(spark, sample_dir, "place_replies")
    ).collect()
    held_out = [row for row in examples if row.reply_id % 5 == 0]
    train, test = (
        [(row.place.split(",")[-1].strip(" ").lower(), row.label) for row in rows]
        for rows in ([row for row in examples if row.reply_id % 5], held_out)
    )
    predictions = dict(sorted_tuples(queries.learn_place_country(spark, sample_dir)))
    places = {
        row["place"]
        for table in ("quake_raw", "place_replies")
        for row in read_rows(sample_dir, table)
    }
    assert predictions.keys() == places - {None}
    assert len(held_out) >= 150
    accuracy = np.mean([predictions[row.place] == row.label for row in held_out])
    assert accuracy >= majority_accuracy(train, test, None) - 0.03


def test_held_out_replies_do_not_affect_predictions(spark, tmp_path):
    def make_reply(reply_id: int, country: str) -> dict:
        return {
            "reply_id": reply_id,
            "place": "Avo, Bel",
            "reply": json.dumps({"response": {"country": country}}),
        }

    replies = [
        make_reply(1, "Bel"),
        *(make_reply(i * place_country.HOLDOUT_INTERVAL, "Dorn") for i in range(9)),
    ]
    data_dir = write_input_tables(tmp_path, place_replies=replies)
    assert sorted_tuples(queries.learn_place_country(spark, data_dir)) == [
        ("Avo, Bel", "Bel")
    ]


def test_unseen_suffixes_are_labelled_by_fuzzy_match(spark):
    train = [
        ("Avo, Belmar", "Belmar"),
        ("Ura, Belmar", "Belmar"),
        ("Oke, Belmar", "Dorn"),
        ("Avo Sea", None),
    ]
    model = place_country.fit(
        create_small_df(spark, train, "place string, label string")
    )
    expected = dict.fromkeys(
        ["X, BELMAR ", "X, Belmor", "X, Blmar", "off the coast of Belmar"], "Belmar"
    )
    expected |= dict.fromkeys(["Avo Sea", "X, Elsewhere", ""])
    places_df = create_small_df(
        spark, [(place,) for place in [*expected, "", None]], "place string"
    )
    assert sorted_tuples(place_country.predict(model, places_df)) == sorted(
        expected.items()
    )


def to_unit_vectors(latitudes, longitudes) -> np.ndarray:
    lat_rad = np.radians(latitudes)
    lon_rad = np.radians(longitudes)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def test_epicentre_clusters_are_compact_converged_and_deterministic(spark, sample_dir):
    events = sorted(
        filter(is_on_globe, latest_events(read_rows(sample_dir))),
        key=lambda row: row["id"],
    )
    result = sorted_tuples(queries.learn_epicentre_clusters(spark, sample_dir))
    ids, clusters, *centroid_coords = map(np.array, zip(*result, strict=True))
    points = to_unit_vectors(
        *[[row[name] for row in events] for name in ("latitude", "longitude")]
    )
    centroids = to_unit_vectors(*centroid_coords)
    assert list(ids) == [row["id"] for row in events]
    assert set(clusters) == set(range(20))
    for cluster in range(20):
        centroid = centroids[clusters == cluster][0]
        vector_sum = points[clusters == cluster].sum(axis=0)
        assert (
            np.linalg.norm(centroid - vector_sum / np.linalg.norm(vector_sum)) <= 0.02
        )
        assert (
            np.linalg.norm(points - centroids, axis=1)
            <= np.linalg.norm(points - centroid, axis=1) + 1e-6
        ).all()
    assert ((points - centroids) ** 2).sum() <= 0.12 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    shuffled_df = current_events_with_id(
        read_input(spark, sample_dir, "quake_raw")
    ).repartition(5)
    assert sorted_tuples(
        epicentres.cluster_epicentres(shuffled_df), "id", "cluster"
    ) == [row[:2] for row in result]


@pytest.mark.parametrize("distinct", [1, 19, 20, 21])
def test_cluster_count_equals_distinct_epicentres_up_to_limit(spark, distinct):
    rows = [quake(str(i), latitude=10 + i % distinct / 10_000) for i in range(60)]
    cluster_sizes = Counter(
        sorted_tuples(epicentres.cluster_epicentres(make_df(spark, rows)), "cluster")
    )
    assert len(cluster_sizes) == min(distinct, 20)


def poisson_log_likelihood(rows, column: str) -> float:
    return sum(
        row.observed_events * math.log(row[column]) - row[column] for row in rows
    )


def test_forecast_beats_regional_mean_on_held_out_week(spark):
    """Simulate a constant background rate per region and an Omori aftershock sequence per mainshock."""
    rng, rows = Random(6), []
    for region in range(120):
        shocks = [(rng.uniform(0, 180), 5.0) for _ in range(rng.choice([5, 40]))]
        for start in [rng.uniform(0, 180) for _ in range(3)]:
            shocks += [(start, 7.0)] + [
                (start + 0.05 * (rng.random() ** -5 - 1), 5.0) for _ in range(60)
            ]
        rows += [
            (region, T0 + int(day * DAY_MS), mag) for day, mag in shocks if day < 180
        ]
    events = [
        quake(str(i), longitude=2.0 * cell - 120, time=time, mag=mag)
        for i, (cell, time, mag) in enumerate(rows)
    ]
    result = forecast.backtest(make_df(spark, events)).collect()
    assert len(result) == 120
    assert poisson_log_likelihood(result, "expected_events") > poisson_log_likelihood(
        result, "mean_weekly_events"
    )


def plausible_events(data_dir: str) -> list[tuple[tuple[int, int], int]]:
    """Return the region and time of each event that the forecast should count."""
    return [
        (
            (
                min(row["latitude"] // 2 * 2, 88),
                (row["longitude"] // 2 * 2 + 180) % 360 - 180,
            ),
            row["time"],
        )
        for row in filter(is_on_globe, latest_events(read_rows(data_dir)))
        if 5 <= (row["mag"] or 0) <= 10
        and row["time"] is not None
        and row["time"] <= row["dwh_create_timestamp"].timestamp() * 1000
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_every_region_with_events_gets_one_positive_forecast(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    forecasts = queries.aftershock_forecast(spark, data_dir).collect()
    assert sorted(row[:2] for row in forecasts) == sorted(
        {region for region, _ in plausible_events(data_dir)}
    )
    assert all(
        0 < row.chance_of_any <= min(1, row.expected_events) for row in forecasts
    )


def test_backtest_counts_every_event_in_last_week(spark, sample_dir):
    events = plausible_events(sample_dir)
    cutoff_ms = max(time for _, time in events) - forecast.WEEK_MS
    observed_counts = Counter(region for region, time in events if time > cutoff_ms)
    assert observed_counts.keys() - {
        region for region, time in events if time <= cutoff_ms
    }
    result = queries.aftershock_forecast_backtest(spark, sample_dir).collect()
    assert Counter({row[:2]: row.observed_events for row in result}) == observed_counts
    assert poisson_log_likelihood(result, "expected_events") > poisson_log_likelihood(
        result, "mean_weekly_events"
    )


@pytest.mark.parametrize(("swarm", "foreshocks"), [(3_000, 0), (5_000, 0), (5_000, 3)])
def test_swarm_does_not_affect_forecast_for_distant_region(spark, swarm, foreshocks):
    end_ms = T0 + 19 * forecast.WEEK_MS
    steady = [
        quake(f"s{week}", time=end_ms - 3 * DAY_MS - week * forecast.WEEK_MS)
        for week in range(20)
    ]
    ages_ms = [*range(swarm), *[forecast.WEEK_MS] * foreshocks]
    distant = [
        quake(f"d{i}", longitude=120.0, time=end_ms - age_ms)
        for i, age_ms in enumerate(ages_ms)
    ]
    region = (
        forecast.forecast_next_week(make_df(spark, steady + distant))
        .where("region_lon = 20")
        .first()
    )
    assert (region.mean_weekly_events, region.expected_events) == pytest.approx(
        (1, 1), abs=0.1
    )


def test_forecast_counts_old_events_and_flags_unfitted_model(spark):
    rows = [
        quake("recent"),
        quake("old", longitude=50.0, time=T0 - 100 * forecast.WEEK_MS),
    ]
    base_df = forecast.forecast_next_week(make_df(spark, rows))
    assert sorted_tuples(base_df, "region_lon", "is_fitted", "omori_p") == [
        (20, False, None),
        (50, False, None),
    ]
    updated_df = forecast.forecast_next_week(
        make_df(spark, [*rows, {**rows[1], "id": "also old"}])
    )
    assert (
        updated_df.where("region_lon = 50").first().expected_events
        > base_df.where("region_lon = 50").first().expected_events
    )
