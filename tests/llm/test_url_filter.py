from __future__ import annotations

import random
import re

from tests.llm.support import assert_columns_preserved, documents
from tests.support import explain_plan, sorted_tuples
from tremorlake.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    classify_captures,
    validity_intervals,
)

CAPTURES_SCHEMA = "page_id long, url string, fetched_at int"
ENTRIES_SCHEMA = (
    "pattern string, action string, category string, listed_at int, expires_at int"
)


def reference_action(url: str, fetched_at: int, entries: list[tuple]) -> str | None:
    host, *path = url.removeprefix("https://").split("/")
    labels = host.split(".")
    for start in range(len(labels)):
        for depth in reversed(range(len(path) + 1)):
            pattern = "/".join([".".join(labels[start:]), *path[:depth]])
            matches = [
                entry
                for entry in entries
                if entry[0] == pattern and entry[3] <= fetched_at
            ]
            if matches:
                _, action, _, _, expires_at = max(
                    matches,
                    key=lambda entry: (
                        entry[3],
                        ACTIONS.index(entry[1]),
                        entry[4] or 999,
                    ),
                )
                if action != "remove" and fetched_at < (expires_at or 999):
                    return action
    return None


def test_classification_matches_blocklist_replay(spark, any_size):
    rng = random.Random(4)

    def random_pattern() -> str:
        host = rng.choice(
            ["hot.example"] * 3
            + ["a.hot.example", "b.example", "c.b.example", "nothot.example"]
        )
        return "/".join([host, *rng.choices("xy", k=rng.randint(0, 2))])

    entries = [
        (
            random_pattern(),
            rng.choice(ACTIONS),
            None,
            day,
            rng.choice([None, None, day + rng.randint(1, 9)]),
        )
        for day in rng.choices(range(60), k=150)
    ]
    captures = [
        (page_id, f"https://{random_pattern()}/x", rng.randint(-2, 70))
        for page_id in range(400)
    ]
    classified_df = classify_captures(
        documents(spark, captures, CAPTURES_SCHEMA),
        documents(spark, entries * 2, ENTRIES_SCHEMA),
    )
    expected = [
        (page_id, reference_action(url, fetched_at, entries))
        for page_id, url, fetched_at in captures
    ]
    assert sorted_tuples(classified_df, "page_id", "ruling.action") == expected
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", explain_plan(classified_df)
    )


def test_converts_entries_to_validity_intervals(spark):
    valid_entries = [
        ("A.example.", " Block", "x", 1, None),
        ("a.example/", "remove", None, 5, None),
        ("a.example", "allow", "y", 7, 9),
    ]
    invalid_entries = [
        (None, "block", "", 1, 2),
        ("b", None, "", 1, 2),
        ("b", "block", "", None, 2),
        ("/p", "block", "", 1, 2),
    ]
    intervals_df = validity_intervals(
        documents(spark, valid_entries + invalid_entries, ENTRIES_SCHEMA)
    )
    assert sorted_tuples(intervals_df) == [
        ("a.example", "allow", "y", 7, 9),
        ("a.example", "block", "x", 1, 5),
    ]


def test_handles_edge_case_urls(spark):
    entries = [
        ("bad.example", "block", None, 0, None),
        ("bad.example/ok", "allow", None, 0, None),
    ]
    entries_df = documents(spark, entries, ENTRIES_SCHEMA)
    long_url = f"//{'a.' * 9_999}bad.example{'/p' * 99_999}"
    blocked_urls = [
        " HTTP://user:x@WWW.Bad.Example.:80/okay?ok#ok",
        "bad.example",
        long_url,
    ]
    allowed_urls = [
        None,
        "",
        "::",
        "http://bad.example@good.example",
        "http://bad.example//ok/1",
        "//x.example/bad.example",
    ]
    input_df = documents(
        spark,
        [
            *((1, url, 5) for url in blocked_urls + allowed_urls * 2),
            (None, "bad.example", None),
        ],
        CAPTURES_SCHEMA,
    )
    filtered_df = drop_blocked(input_df, entries_df)
    assert sorted(map(str, (row.url for row in filtered_df.collect()))) == sorted(
        map(str, [*allowed_urls * 2, "bad.example"])
    )
    assert_columns_preserved(filtered_df, input_df)
    assert_columns_preserved(
        classify_captures(input_df, entries_df), input_df, "ruling"
    )
    assert drop_blocked(input_df, entries_df.limit(0)).count() == input_df.count()
