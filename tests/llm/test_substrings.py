from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import data_file_mtimes, fail_first_task_attempts, sorted_tuples
from tremorlake.folders import ReadOnlyFolder
from tremorlake.llm.substrings import (
    SuffixIndex,
    remove_spans,
    plan_layout,
    remove_duplicate_substrings,
    find_duplicate_spans,
)
from tremorlake.llm.suffix_arrays import TieredSuffixArray, SuffixSampler


def reference_duplicate_masks(
    rows: list[tuple[int, bytes]], length: int
) -> dict[int, list[bool]]:
    seen_windows, masks = set(), {}
    for doc_id, data in sorted(rows):
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        masks[doc_id] = [False] * len(data)
        for start in (
            start for start, window in enumerate(windows) if window in seen_windows
        ):
            masks[doc_id][start : start + length] = [True] * length
        seen_windows.update(windows)
    return masks


def expected(rows: list[tuple], length: int = 50) -> dict[int, tuple]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in rows}
    return {
        doc_id: (
            len(mask),
            sum(is_duplicate for is_duplicate, _ in groupby(mask)),
            bytes(
                byte
                for byte, is_duplicate in zip(encoded[doc_id], mask, strict=True)
                if not is_duplicate
            ),
        )
        for doc_id, mask in reference_duplicate_masks(
            list(encoded.items()), length
        ).items()
    }


def collect_results(result_df) -> dict[int, tuple]:
    return {
        row.doc_id: (row.n_bytes, len(row.removed), bytes(row.kept))
        for row in result_df.collect()
    }


def make_corpus() -> list[tuple]:
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        "ab" * 400,
        "x" + "ba" * 30,
        "\0" * 70,
        "\0" * 49,
        "\0" * 50,
    ]
    for _ in range(120):
        source = rng.choice(texts[6:])
        start = rng.randrange(len(source))
        excerpt = source[
            start : start + rng.choice([30, 45, 48, 49, 50, 51, 200, 2000])
        ]
        texts.append(
            f"{random_text(rng, 12)} a phrase that nearly every text has {random_text(rng, 9)}{excerpt}{random_text(rng, 5)}"
        )
    texts += [texts[6][60_000:70_000], texts[20], texts[20]]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))


def test_substring_removal_matches_brute_force(spark):
    rows = make_corpus()
    assert collect_results(
        remove_duplicate_substrings(fail_first_task_attempts(documents(spark, rows)))
    ) == expected(rows)


def test_result_is_unchanged_by_sharding_hot_seeds_and_multi_hop_routing(spark):
    rows = make_corpus()
    input_df = documents(spark, rows)
    layout = plan_layout(input_df, shard_bytes=8_000, fan_out=4)
    assert layout.route.shards > 16 and len(layout.hot_seeds) > 0
    assert collect_results(
        remove_spans(input_df, find_duplicate_spans(input_df, layout))
    ) == expected(rows)


@pytest.mark.parametrize("length", [1, 2, 7, 8, 13, 50, 51, 100])
def test_tiered_suffix_array_finds_duplicates_in_any_order_with_bounded_levels(length):
    rng = random.Random(length)
    sampler = SuffixSampler(length)
    phrases = [bytes(rng.choices(b"ab\0", k=rng.randint(1, length))) for _ in range(4)]
    rows = [
        (doc_id, b"".join(rng.choices(phrases, k=12)).ljust(length))
        for doc_id in rng.sample(range(99), 40)
    ]
    suffix_array = TieredSuffixArray(sampler)
    masks = {doc_id: np.zeros(len(data), bool) for doc_id, data in rows}
    for doc_id, data in rows:
        for span in suffix_array.add(sampler.sample([(doc_id, 0, data)])).to_pylist():
            masks[span["doc_id"]][span["start"] : span["end"]] = True
    assert {
        doc_id: mask.tolist() for doc_id, mask in masks.items()
    } == reference_duplicate_masks(rows, length)
    assert (
        len(suffix_array.levels)
        <= sum(
            len(level.suffixes) for level in suffix_array.levels.values()
        ).bit_length()
        + 1
    )
    assert all(
        (level.seeds[:-1] <= level.seeds[1:]).all()
        for level in suffix_array.levels.values()
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    text = "a text of more than fifty bytes that several rows have in common"
    result_df = remove_duplicate_substrings(
        documents(spark, [(1, text), (1, text), (2, text), (2, text), (None, text)])
    )
    assert sorted_tuples(result_df.selectExpr("doc_id", "length(kept)")) == [
        (None, 64),
        (1, 64),
        (1, 64),
        (2, 0),
        (2, 0),
    ]


def test_persisted_index_adds_batches_and_rewrites_only_small_levels(spark, tmp_path):
    rows = sorted(make_corpus())
    folder = ReadOnlyFolder(spark, str(tmp_path / "index"))
    SuffixIndex.create(folder, plan_layout(documents(spark, rows), shard_bytes=100_000))
    actual = {}
    for batch in (rows[:60], rows[60:-1], rows[-1:]):
        batch_df = documents(spark, batch)
        actual |= collect_results(
            remove_spans(batch_df, SuffixIndex(folder).add(batch_df))
        )
    assert actual == expected(rows)
    sizes = [
        sum(path.stat().st_size for path in data_file_mtimes(generation))
        for generation in sorted(tmp_path.glob("*/generations/*"))
    ]
    assert sizes[2] < sum(sizes) / 4
