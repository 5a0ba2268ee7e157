from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
)
from tests.support import fail_first_task_attempts, sorted_tuples
from tremorlake.llm import simhash
from tremorlake.session import create_small_df

MASK = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def component_labels(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 300) for _ in range(30)),
        random_text(rng, 40_000),
        "a b c d " * 20_000,
    ]
    texts += [f"{texts[8]} {random_text(rng, i % 9)}" for i in range(120)] + [
        texts[9].upper(),
        texts[10],
    ]
    return list(enumerate(texts))


def test_near_duplicate_groups_match_brute_force(spark):
    rows = make_corpus()
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    group_ids = component_labels(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ],
    )
    actual = sorted_tuples(
        simhash.near_duplicate_groups(fail_first_task_attempts(documents(spark, rows)))
    )
    expected = [
        (doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id in fingerprints
    ]
    assert [
        (doc_id, fingerprint & MASK, group_id)
        for doc_id, fingerprint, group_id in actual
    ] == expected
    assert (
        len({fingerprints[doc_id] for doc_id in fingerprints if group_ids[doc_id] == 8})
        > 10
    )


@pytest.mark.parametrize("segments", [2, 3, 4])
def test_connected_components_match_brute_force_for_each_segment_count(
    spark, as_if_huge, segments
):
    rng, fingerprints = random.Random(segments), set()
    for cluster_size in [300, *[4] * 60]:
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            for _ in range(cluster_size)
        }
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & MASK).bit_count() <= 4
    ]
    fingerprints_df = create_small_df(spark, zip(fingerprints), "fingerprint long")
    edges = sorted_tuples(
        simhash.build_hamming_edges(
            fingerprints_df, simhash.split_into_segments(segments, 4), 4, block_size=16
        )
    )
    assert component_labels(fingerprints, edges) == component_labels(
        fingerprints, close_pairs
    )
    assert len(edges) < len(close_pairs)


@pytest.mark.parametrize("max_distance", range(9))
def test_default_segments_cover_all_pairs_within_max_distance(max_distance):
    radii = [segment.radius for segment in simhash.default_segments(max_distance)]
    assert max(radii) <= 1 and sum(radius + 1 for radius in radii) == max_distance + 1


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c d e"),
        (5, "a b c d e"),
        (3, "A b  c d e"),
        (None, "a b c d e"),
        (None, "x"),
        (None, "y"),
    ]
    input_df = documents(spark, [*rows, (7, None), (8, ""), (9, "z"), (9, "z")])
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "x"),
        (None, "y"),
        (3, "A b  c d e"),
        (7, None),
        (9, "z"),
    ]
    assert_columns_preserved(deduplicated_df, input_df)
    assert simhash.near_duplicate_groups(input_df).count() == 10
