"""Tests for the marts: surrogate keys, the date dimension, and incremental refreshes versus full rebuilds."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tests.support import (
    T0,
    data_file_mtimes,
    make_df,
    make_lookups,
    quake,
    sorted_tuples,
)
from tremorlake.ingest.load import insert_new
from tremorlake.models import dimensions, refresh
from tremorlake.models.fact import fact_seismic_event
from tremorlake.models.marts import DIMENSIONS, FACT, derive_marts
from tremorlake.models.presentation import (
    extend_mart,
    open_views,
    publish_views,
    read_mart,
    store_mart,
    store_marts,
)
from tremorlake.models.staging import stage, stage_all
from tremorlake.places.gazetteer import gazetteer
from tremorlake.sources.inputs import read_inputs
from tremorlake.sources.schemas import LOAD_TIME_COLUMN
from tremorlake.sources.upserts import IS_UPDATE_COLUMN
from tremorlake.sources.warehouse import Warehouse


def build_fact(raw_df):
    return fact_seismic_event(stage(raw_df, "seismic_event"))


def build_location_dim(raw_df, enrich_places):
    return dimensions.dim_location(stage(raw_df, "location"), enrich_places)


def loaded(raw_df, batch_df):
    main_table = Warehouse.scratch(raw_df.sparkSession, main=raw_df).main
    insert_new(main_table, batch_df)
    return main_table.read()


def rows_without_metadata(df) -> list[tuple]:
    return sorted_tuples(df.drop(LOAD_TIME_COLUMN, IS_UPDATE_COLUMN))


def test_date_dimension_matches_python_datetime(spark):
    days = [date(2015, 1, 1) + timedelta(days=offset) for offset in range(7670)]
    assert days[-1] == date(2035, 12, 31)
    assert rows_without_metadata(dimensions.dim_date(spark)) == [
        (
            day,
            day.day,
            f"{day:%A}",
            day.isoweekday(),
            day.isoweekday() > 5,
            day.isocalendar().week,
        )
        + (day.month, f"{day:%B}", (day.month + 2) // 3, day.year, f"{day:%Y-%m}")
        for day in days
    ]


def test_surrogate_keys_stay_compatible_with_stored_marts(spark):
    # Synthetic test event.
    row = quake(
        "us7000abcd",
        place="Banda Sea",
        time=1700000100000,
        mag=5.6,
        magtype="mww",
        felt=0,
    )
    (fact,) = build_fact(make_df(spark, [row])).collect()
    assert (fact.event_timestamp, fact.date_key) == (
        datetime(2023, 11, 14, 22, 15),
        date(2023, 11, 14),
    )
    assert fact.event_key == "c934f5706e750cafc075c74d5882d8d2"
    assert fact.location_key == "62d9330cb15d6c176df87b8218aaf182"
    assert fact.event_class_key == "87fc153339f1d771e2ba0212fa3c1cdc"
    assert fact.alert_status_key == "58f1abd7148790f06be8d9ffbba4a9a0"


def test_fact_keeps_low_magnitude_events_and_parses_place_offsets(spark):
    places = {
        "a": "10 km NE of Avo, Bel",
        "b": "5 km ESE of Avo",
        "c": "Avo Sea",
        "d": "10km NE of Avo",
    }
    fact_df = build_fact(
        make_df(
            spark,
            [
                quake(event_id, place=place, mag=3.8)
                for event_id, place in places.items()
            ],
        )
    )
    assert sorted_tuples(
        fact_df, "event_id", "direction_from_place", "distance_from_place_km"
    ) == [
        ("a", "NE", "10 km"),
        ("b", "ESE", "5 km"),
        ("c", None, None),
        ("d", None, None),
    ]


def test_alert_dimension_uses_review_flag_from_latest_row(spark):
    rows = [
        quake("a", alert="red", tsunami=1, felt=5),
        quake("b", felt=0),
        quake("c", status="automatic", time=T0 + 1),
    ]
    dim_df = dimensions.dim_alert_status(stage(make_df(spark, rows), "alert_status"))
    assert sorted_tuples(dim_df, *dim_df.columns[1:6]) == [
        (None, None, "N", "N", "N"),
        ("red", 4, "Y", "Y", "Y"),
    ]


def test_fact_surrogate_keys_exist_in_dimensions(spark, odd_dir):
    raw_df, mag_types_df, countries_df = read_inputs(
        spark, odd_dir, "quake_raw", "magnitude_types", "countries"
    )
    marts = derive_marts(
        spark,
        {**stage_all(raw_df), "magnitude_types": mag_types_df},
        gazetteer(countries_df),
    )
    for name in DIMENSIONS.keys() - {"dim_date"}:
        key = DIMENSIONS[name].key
        assert set(sorted_tuples(marts[FACT], key)) <= set(
            sorted_tuples(marts[name], key)
        )


def test_fact_refresh_matches_full_rebuild(spark, warehouse, odd_dir):
    raw_df, batch_df = read_inputs(spark, odd_dir, "quake_raw", "quake_landing")
    store_mart(warehouse, FACT, build_fact(raw_df))
    refresh.refresh_fact(warehouse, batch_df, raw_df)
    assert refresh.refresh_fact(warehouse, batch_df, raw_df).isEmpty()
    assert rows_without_metadata(
        warehouse.table("marts", FACT).read()
    ) == rows_without_metadata(build_fact(loaded(raw_df, batch_df)))


def test_location_dimension_refresh_matches_full_rebuild(spark, warehouse, odd_dir):
    raw_df, batch_df, countries_df = read_inputs(
        spark, odd_dir, "quake_raw", "quake_landing", "countries"
    )
    enrich_places = gazetteer(countries_df)
    store_mart(warehouse, "dim_location", build_location_dim(raw_df, enrich_places))
    expected = rows_without_metadata(
        build_location_dim(loaded(raw_df, batch_df), enrich_places)
    )
    for _ in range(2):
        refresh.refresh_locations(warehouse, batch_df, raw_df, enrich_places)
        assert rows_without_metadata(read_mart(warehouse, "dim_location")) == expected


def test_refresh_skips_enrichment_for_existing_places(spark, warehouse):
    raw_df = make_df(spark, [quake("a", place="Avo, Bel")])
    store_mart(
        warehouse, "dim_location", build_location_dim(raw_df, make_lookups(spark)[1])
    )
    batch_df = make_df(
        spark,
        [quake("b", place="Avo, Bel", latitude=-1.0), quake("c", place="Ura, Bel")],
    )
    stub_columns = {"region": F.lit("asked"), "country": F.lit("asked")}
    upserted_df = refresh.refresh_locations(
        warehouse, batch_df, raw_df, lambda df: df.withColumns(stub_columns)
    )
    assert sorted_tuples(
        upserted_df, "location", "action", "region", "lat_hemisphere"
    ) == [
        ("Avo, Bel", "updated", "Avo", "S"),
        ("Ura, Bel", "inserted", "asked", "N"),
    ]


def test_single_row_refresh_is_append_only_and_needs_no_main_table(spark, warehouse):
    raw_df = make_df(
        spark, [quake(f"e{i}", place=f"Town {i}, Bel") for i in range(500)]
    )
    mag_types_df, enrich_places = make_lookups(spark)
    marts = derive_marts(
        spark, {**stage_all(raw_df), "magnitude_types": mag_types_df}, enrich_places
    )
    publish_views(warehouse, store_marts(warehouse, marts))
    tables = [warehouse.table("marts", name) for name in ("dim_location", FACT)]
    before = [data_file_mtimes(table.location.path) for table in tables]
    batch_df = make_df(spark, [quake("tie", place="Town 7, Bel", latitude=-1.0)])
    refresh.refresh_marts(warehouse, batch_df, mag_types_df, enrich_places)
    for table, mtimes in zip(tables, before, strict=True):
        assert mtimes.items() < data_file_mtimes(table.location.path).items()
        assert table.read().count() == 501
    dim_df = spark.table(f"{warehouse.database('presentation')}.dim_location_view")
    assert (
        dim_df.count(),
        sorted_tuples(dim_df.where("lat_hemisphere = 'S'"), "location"),
    ) == (500, [("Town 7, Bel",)])


def test_view_reflects_mart_changes_without_being_recreated(spark, warehouse):
    def read_view_ids() -> list[tuple]:
        return sorted_tuples(
            spark.table(
                f"{warehouse.database('presentation')}.fact_seismic_event_view"
            ),
            "event_id",
        )

    a_df, b_df, c_df = (
        build_fact(make_df(spark, [quake(event_id)])) for event_id in "abc"
    )
    publish_views(warehouse, {FACT: store_mart(warehouse, FACT, a_df)})
    assert read_view_ids() == [("a",)]
    store_mart(warehouse, FACT, b_df)
    assert read_view_ids() == [("b",)]
    extend_mart(warehouse, FACT, c_df)
    assert read_view_ids() == [("b",), ("c",)]


def test_open_views_registers_missing_views_from_stored_marts(spark):
    warehouse = Warehouse.scratch(spark.newSession())
    store_mart(warehouse, FACT, build_fact(make_df(spark, [quake("a")])))
    open_views(warehouse)
    assert sorted_tuples(
        warehouse.spark.sql("SELECT event_id FROM fact_seismic_event_view")
    ) == [("a",)]
