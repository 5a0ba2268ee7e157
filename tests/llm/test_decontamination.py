from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
)
from tests.support import sorted_tuples
from tremorlake.llm.arrays import hash_windows
from tremorlake.llm.decontamination import (
    BlockIndex,
    ItemIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tremorlake.llm.text import TokenizedTexts

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 12])
def test_block_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(50)]
    probes = [
        rng.choice(items)
        ^ sum(1 << bit for bit in rng.sample(range(64), radius + n % 2))
        for n in range(3_000)
    ]
    pairs = {
        (i, item_id, (a ^ b).bit_count())
        for i, a in enumerate(probes)
        for item_id, b in enumerate(items)
    }
    index = BlockIndex(np.array(items, np.uint64), MatchConfig(radius=radius))
    assert index.near(np.array(probes, np.uint64)) == {
        pair for pair in pairs if pair[2] <= radius
    }


def test_sliding_windows_match_brute_force():
    rng = random.Random(1)
    config = MatchConfig(shingle_words=2, radius=14, min_similarity=0.6)
    items = [random_text(rng, size).replace(".", "") for size in (6, 12, 12, 25)]
    edited = [
        " ".join(
            "x" if rng.random() < 0.06 else word for word in rng.choice(items).split()
        )
        for _ in range(40)
    ]
    texts = [
        f"{random_text(rng, n % 3)} {text} {random_text(rng, n % 5)}".replace(".", "")
        for n, text in enumerate(edited)
    ]
    texts += ["", "x", items[3].rsplit(" ", 2)[0]]

    def simhash(words: list[str]) -> int:
        hashes = hash_windows(TokenizedTexts([" ".join(words)]).hashes, 2).tolist()
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )

    def max_similarity(text: list[str], item: list[str]) -> float:
        windows = [
            text[start : start + len(item)]
            for start in range(max(1, len(text) - len(item) + 1))
        ]
        candidates = [
            window
            for window in windows
            if (simhash(window) ^ simhash(item)).bit_count() <= 14
        ]
        item_bag = Counter(config.shingles(item))
        bags = [Counter(config.shingles(window)) for window in candidates]
        return round(
            max(
                ((item_bag & bag).total() / (item_bag | bag).total() for bag in bags),
                default=0,
            ),
            12,
        )

    results = ItemIndex(list(range(4)), items, {}, 4, config).matches(texts)
    scores = [
        [
            (i, max_similarity(text.split(), item.split()))
            for i, item in enumerate(items)
        ]
        for text in texts
    ]
    assert [sorted(match[:2] for match in row) for row in results] == [
        [s for s in row if s[1] >= 0.6] for row in scores
    ]
    assert (
        results[-1] and sum(0.6 <= match[1] < 1 for row in results for match in row) > 5
    )


@pytest.mark.parametrize("template_words", [0, 25])
def test_default_config_finds_all_windows_meeting_similarity_threshold(template_words):
    # The items and their corrupted copies are synthetic.
    rng, config = random.Random(2), MatchConfig()

    def random_words(count: int) -> list[str]:
        return [f"w{rng.randrange(500)}" for _ in range(count)]

    def count_shingles(words: list[str]) -> Counter:
        return Counter(
            " ".join(words[start : start + 5]) for start in range(len(words) - 4)
        )

    template, texts = random_words(template_words), []
    items = [template + random_words(rng.randint(30, 60)) for _ in range(15)] + [
        random_words(7) * 8
    ]
    for item in items * 10:
        pos = rng.randrange(len(item))
        edited = (
            item[:pos]
            + rng.choice([["x"], ["x"], [], ["x", item[pos]]])
            + item[pos + 1 :]
        )
        texts.append(
            random_words(rng.randrange(4))
            + edited * rng.choice([1, 1, 1, 2])
            + random_words(rng.randrange(4))
        )
    texts += [item[offset:] for item in items for offset in (8, 22)]
    doc_freq = Counter(shingle for item in items for shingle in count_shingles(item))

    def weighted_jaccard(item_bag: Counter, window_bag: Counter) -> float:
        intersection, union = (
            math.fsum(
                count * math.log1p(len(items) / (doc_freq[s] if s in item_bag else 1))
                for s, count in bag.items()
            )
            for bag in (item_bag & window_bag, item_bag | window_bag)
        )
        return round(intersection / union, 12)

    def reference_matches(text: list[str]):
        for item_id, item in enumerate(items):
            if (item_bag := count_shingles(item)) & count_shingles(text):
                starts = range(max(1, len(text) - len(item) + 1))
                scores = [
                    weighted_jaccard(
                        item_bag, count_shingles(text[start : start + len(item)])
                    )
                    for start in starts
                ]
                if max(scores) >= 0.8:
                    yield item_id, max(scores), sum(
                        len(word) + 1 for word in text[: scores.index(max(scores))]
                    )

    index = ItemIndex(
        list(range(len(items))),
        list(map(" ".join, items)),
        doc_freq,
        len(items),
        config,
    )
    results = index.matches(list(map(" ".join, texts)))
    assert [sorted((*match[:2], match[3]) for match in row) for row in results] == [
        list(reference_matches(text)) for text in texts
    ]
    assert sum(match[2] > 11 for row in results for match in row) > 5


@pytest.mark.parametrize("portion_entries", [1_500, 10**6])
def test_detects_injected_items_and_keeps_clean_documents(spark, portion_entries):
    rng = random.Random(3)
    items = [random_text(rng, size).rstrip(".") for size in (5, 20, 20, 57, 400)]
    edge_cases = [(1, items[1]), (None, "n u l l id"), (8, None), (9, "an be")]
    benchmark_df = documents(spark, [*enumerate(items), *edge_cases], ITEMS_SCHEMA)
    reformatted = items[2].replace(" ", ",\n")
    contaminated = [
        items[0],
        f"{random_text(rng, 70_000)} {items[1].upper()}!",
        f"“{reformatted}” {items[3]} {items[3]}",
        f"{random_text(rng, 9)} {items[4].replace(items[4].split()[200], 'changed', 1)}",
        "n-u-l-l id",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        "an be",
        items[3][:100],
        items[3][100:],
        *(random_text(rng, 300) for _ in range(50)),
    ]
    input_df = documents(
        spark, [*enumerate(contaminated + clean), (0, items[0]), (None, items[0])]
    )
    matches_df = find_contamination(
        input_df, benchmark_df, portion_entries=portion_entries
    )
    long_item_matches = sorted_tuples(
        matches_df.where("item_id IS DISTINCT FROM 9"), "doc_id", "item_id"
    )
    assert long_item_matches == [
        (None, 0),
        (0, 0),
        (0, 0),
        (1, 1),
        (2, 2),
        (2, 3),
        (3, 4),
        (4, None),
    ]
    short_item_docs = {
        n: text
        for n, text in enumerate(contaminated + clean)
        if re.search(r"(?i)\ban\W+be\b", text or "")
    }
    assert sorted(
        row.doc_id for row in matches_df.where("item_id = 9").collect()
    ) == list(short_item_docs)
    match = matches_df.where("doc_id = 1 AND item_id = 1").first()
    assert (
        contaminated[1][match.start : match.end],
        match.similarity,
        match.distance,
    ) == (items[1].upper(), 1, 0)
    clean_df = drop_contaminated(
        input_df, benchmark_df, portion_entries=portion_entries
    )
    assert Counter(row.text for row in clean_df.collect()) == Counter(clean) - Counter(
        short_item_docs.values()
    )
    assert_columns_preserved(clean_df, input_df)


@pytest.mark.parametrize("radius", [None, 11])
def test_detects_short_items_and_items_without_spaces(spark, radius):
    # The items and texts are synthetic.
    items = [
        "Zorblat",
        "what is a quib",
        "紫色的河流有几座桥，哪一座最长",
        "แม่น้ำสีม่วงมีสะพานกี่แห่ง",
        "?!",
    ]
    contaminated = [
        "a ZORBLAT, a zorblat",
        "So: what is a quib?",
        f"请问{items[2]}呢",
        f"ถามว่า{items[3]}ครับ",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        "zorblats",
        "so what is",
        "a quib",
        "what is a small quib",
        "紫色的河流",
        "?!",
    ]
    input_df = documents(spark, enumerate(contaminated + clean))
    benchmark_df = documents(spark, enumerate(items), ITEMS_SCHEMA)
    matches_df = find_contamination(input_df, benchmark_df, MatchConfig(radius=radius))
    assert sorted_tuples(matches_df) == [
        (n, n, 1, 0, start, start + len(items[n]))
        for n, start in enumerate([2, 4, 2, 6])
    ]
    clean_df = drop_contaminated(input_df, benchmark_df, MatchConfig(radius=radius))
    assert Counter(row.text for row in clean_df.collect()) == Counter(clean)


def test_downweights_template_shared_by_all_items(spark):
    rng = random.Random(4)
    template = random_text(rng, 100)
    benchmark_df = documents(
        spark,
        [(item_id, f"{template} {random_text(rng, 8)}") for item_id in range(30)],
        ITEMS_SCHEMA,
    )
    input_df = documents(spark, [(1, f"{template} {random_text(rng, 8)}")])
    assert (
        find_contamination(
            input_df, benchmark_df.limit(1), MatchConfig(radius=19)
        ).count()
        == 1
    )
    assert (
        find_contamination(input_df, benchmark_df, MatchConfig(radius=19)).count() == 0
    )
