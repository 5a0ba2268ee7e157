"""Compare the event graph analyses with brute-force reference implementations."""

from __future__ import annotations

from random import Random

import pytest

from tests import brute_force, odd_tables
from tests.support import T0, assert_same_rows, quake, read_rows, write_input_tables
from tremorlake.functions.times import DAY_MS, HOUR_MS
from tremorlake.seismology import families, queries

ANALYSES = [
    "aftershock_families",
    "decluster_catalog",
    "event_alias_groups",
    "seismic_zones",
]


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory) -> str:
    """Write the edge-case rows plus a chain across the antimeridian, a dense swarm and one quake with many IDs."""
    rng = Random(4)
    chain = [
        quake(
            f"chain{step}-{copy}",
            time=T0 + step * HOUR_MS,
            mag=9 - step / 10,
            latitude=-20.0,
            longitude=(357 + step / 4) % 360 - 180,
            ids=f",link{step},link{step + 1},",
        )
        for step in range(24)
        for copy in range(14)
    ]
    swarm = [
        quake(
            f"swarm{i}",
            time=T0 + rng.randrange(2 * DAY_MS),
            mag=round(5 + rng.expovariate(1.2), 1),
            latitude=rng.gauss(40, 0.3),
            longitude=rng.gauss(40, 0.3),
            ids=",hub,",
        )
        for i in range(400)
    ]
    duplicates = [quake(f"twin{i}", mag=7.5) for i in range(100)]
    rows = odd_tables.tables()["quake_raw"] + chain + swarm + duplicates
    return write_input_tables(tmp_path_factory.mktemp("tangled"), quake_raw=rows)


def check(spark, data_dir: str, name: str) -> None:
    assert_same_rows(
        getattr(queries, name)(spark, data_dir),
        getattr(brute_force, name)(read_rows(data_dir)),
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_matches_brute_force_on_edge_cases(spark, tangled_dir, any_size, name):
    check(spark, tangled_dir, name)


@pytest.mark.parametrize("name", ANALYSES)
def test_matches_brute_force_on_sample_tables(spark, sample_dir, name):
    check(spark, sample_dir, name)


def test_expanding_search_finds_same_parents(spark, tangled_dir, monkeypatch):
    monkeypatch.setattr(families, "MAX_SEARCH_COST", 0)
    check(spark, tangled_dir, "aftershock_families")
