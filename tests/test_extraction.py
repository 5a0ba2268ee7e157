"""Tests for model-based place extraction, using stub models and synthetic replies."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests.support import make_df, quake, read_rows, sorted_tuples, write_input_tables
from tremorlake.models.queries import dim_location, dim_location_extracted
from tremorlake.places.extraction import (
    ModelUnavailableError,
    PlaceExtractor,
    hosted_model,
    open_reply_store,
)
from tremorlake.places.queries import place_extract_hosted_model
from tremorlake.session import create_small_df


@pytest.fixture
def questions(tmp_path) -> Path:
    """Return the path of the request log, which has one line per place sent to the model."""
    return tmp_path / "questions.txt"


def model(request_log: Path, failures: int = 0, answers: int = 1000, **options):
    """Create a stub model that fails for the first `failures` prompts and for all prompts after the first `answers`."""

    def complete(prompts):
        places = [prompt.splitlines()[-1] for prompt in prompts]
        with request_log.open("a") as log:
            log.writelines(f"{place}\n" for place in places)
        if not failures < len(request_log.read_text().splitlines()) <= answers:
            raise ConnectionError("busy")
        return [
            json.dumps({"response": {"region": f"{place}, Bel", "country": "Bel"}})
            for place in places
        ]

    return hosted_model(
        "stand-in", lambda: complete, connections=1, first_pause_s=0, **options
    )


def places(spark, *names):
    return create_small_df(spark, [(name,) for name in names], "place string")


def test_model_is_called_only_for_places_without_a_cached_answer(
    spark, warehouse, questions
):
    valid_replies = [
        ("Old", {"response": {"region": "Old", "country": country}})
        for country in ("Dorn", "Dorn", "Zed")
    ]
    archive = [
        {"place": place, "reply": json.dumps(reply)}
        for place, reply in [*valid_replies, ("Avo", {"error": "busy"})]
    ]
    extractor = PlaceExtractor(
        open_reply_store(warehouse, make_df(spark, archive, "place_replies")),
        model(questions),
    )
    extractor(places(spark, "Old", "Avo", None))
    extracted_df = extractor(places(spark, "Old", "Avo", "Ura", None))
    assert sorted_tuples(extracted_df, "place", "region", "country", "answered_by") == [
        (None, None, None, None),
        ("Avo", "Avo", "Bel", "stand-in"),
        ("Old", "Old", "Dorn", "archive"),
        ("Ura", "Ura", "Bel", "stand-in"),
    ]
    assert questions.read_text().split() == ["Avo", "Ura"]


def test_failed_call_is_retried(spark, warehouse, questions):
    extracted_df = PlaceExtractor(
        open_reply_store(warehouse), model(questions, failures=2, attempts=3)
    )(places(spark, "Avo"))
    assert sorted_tuples(extracted_df, "country") == [("Bel",)]


def test_outage_trips_circuit_breaker_and_fails_build(spark, warehouse, questions):
    store = open_reply_store(warehouse)
    places_df = places(spark, *"abcdefghij")
    unavailable_model = model(
        questions, failures=99, attempts=2, prompts_per_call=1, max_failures_in_a_row=3
    )
    with pytest.raises(
        ModelUnavailableError, match="stand-in failed for 10 places: ConnectionError"
    ):
        PlaceExtractor(store, unavailable_model)(places_df)
    assert len(questions.read_text().split()) == 6
    assert (
        sorted_tuples(PlaceExtractor(store, model(questions))(places_df), "country")
        == [("Bel",)] * 10
    )


def test_replies_before_outage_are_persisted_per_chunk(spark, warehouse, questions):
    store = open_reply_store(warehouse)
    places_df = places(spark, *"abcdefghijklmnopqrst")
    failing_model = model(
        questions, answers=13, attempts=1, prompts_per_call=1, max_failures_in_a_row=1
    )
    with pytest.raises(ModelUnavailableError):
        PlaceExtractor(store, failing_model, places_per_chunk=4)(places_df)
    assert store.read().where("reply IS NOT NULL").count() == 13
    assert len(store.location.names()) > 1
    assert (
        sorted_tuples(PlaceExtractor(store, model(questions))(places_df), "country")
        == [("Bel",)] * 20
    )
    assert len(questions.read_text().split()) == 21


@pytest.mark.parametrize("query", [place_extract_hosted_model, dim_location_extracted])
def test_query_caches_model_replies_but_not_offline_fallbacks(
    spark, tmp_path, questions, query
):
    data_dir = write_input_tables(
        tmp_path / "data", quake_raw=[quake("a", place="Avo"), quake("b", place="Ura")]
    )
    for stub_model in (None, model(questions), model(questions), None):
        result_df = query(spark, data_dir, stub_model, str(tmp_path / "replies"))
    assert sorted(questions.read_text().split()) == ["Avo", "Ura"]
    assert sorted_tuples(result_df, "country") == [("Bel",)] * 2


def test_each_place_has_one_result_from_archive_or_offline_rules(spark, odd_dir):
    results = place_extract_hosted_model(spark, odd_dir).collect()
    assert sorted(row.place for row in results) == sorted(
        {row["place"] for row in read_rows(odd_dir)} - {None}
    )
    assert {row.answered_by for row in results} == {"archive", "offline"}
    assert {row.country for row in results if row.place.startswith("Town")} == {"Bel"}


def test_location_dimension_uses_model_only_for_region_and_country(spark, odd_dir):
    extracted_df = dim_location_extracted(spark, odd_dir)
    rule_based_df = dim_location(spark, odd_dir)
    assert sorted_tuples(extracted_df.drop("region", "country")) == sorted_tuples(
        rule_based_df.drop("region", "country")
    )
    model_results = sorted_tuples(
        place_extract_hosted_model(spark, odd_dir), "place", "region", "country"
    )
    assert sorted_tuples(extracted_df, "location", "region", "country") == [
        (None, None, None),
        *model_results,
    ]
