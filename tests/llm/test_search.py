from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import documents
from tests.support import sorted_tuples
from tremorlake.llm.cells import build_cell_index
from tremorlake.llm.cover_tree import BASE, CoverTree, search
from tremorlake.llm.search import quantize, top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def make_clustered_vectors(seed: int, count: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.integers(-900, 900, (12, 6))[rng.integers(0, 12, count)] + rng.integers(
        -30, 30, (count, 6)
    )


def reference_top_k(queries: list[tuple], data: list[tuple], k: int) -> list[tuple]:
    def drop_nulls(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector, *(vector or ()))
        ]

    best = {}
    for query_id, query in drop_nulls(queries):
        for vec_id, vector in (row for row in drop_nulls(data) if row[0] != query_id):
            score, scores = sum(
                a * b for a, b in zip(query, vector, strict=False)
            ), best.setdefault(query_id, {})
            scores[vec_id] = max(score, scores.get(vec_id, score))
    ranked = {
        query_id: sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        for query_id, scores in best.items()
    }
    return sorted(
        (query_id, rank, *pair)
        for query_id, pairs in ranked.items()
        for rank, pair in enumerate(pairs, 1)
    )


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_search_matches_brute_force(spark, block_rows):
    vectors = [
        *make_clustered_vectors(0, 300).tolist(),
        *[[500, 1, 2, 3, 4, 5]] * 150,
        [0] * 6,
        [],
        [7],
        None,
        [1, None],
    ]
    data = [
        *enumerate(vectors),
        (None, [900] * 6),
        (3, vectors[3]),
        (10, [800] * 6),
        (10, [801] * 6),
    ]
    queries = data[::7] + data[-9:]
    input_dfs = (documents(spark, rows, VECTORS_SCHEMA) for rows in (queries, data))
    result = top_inner_products(*input_dfs, 10, block_rows=block_rows)
    assert sorted_tuples(result) == reference_top_k(queries, data, 10)


@pytest.mark.parametrize("span", [2, 1_000], ids=["many ties", "few ties"])
def test_search_handles_unclustered_data_with_cells_smaller_than_k(spark, span):
    data = list(
        enumerate(np.random.default_rng(span).integers(-span, span, (200, 4)).tolist())
    )
    result = top_inner_products(
        documents(spark, data[::9], VECTORS_SCHEMA),
        documents(spark, data, VECTORS_SCHEMA),
        10,
        block_rows=12,
    )
    assert sorted_tuples(result) == reference_top_k(data[::9], data, 10)


def test_query_probes_few_cells_without_losing_recall(spark):
    data = list(enumerate(make_clustered_vectors(4, 2_400).tolist()))
    index = build_cell_index(documents(spark, data, VECTORS_SCHEMA), len(data), 100)
    top_k = reference_top_k(data[::40], data, 10)
    query_rows = [
        (query_id, data[query_id][1], score)
        for query_id, rank, _, score in top_k
        if rank == 10
    ]
    queries_df = documents(spark, query_rows, f"{VECTORS_SCHEMA}, floor long")
    probed_cells = dict(
        queries_df.select("vec_id", index.reaching("vector", "floor")).collect()
    )
    cell_by_vec_id = dict(sorted_tuples(index.members, "vec_id", "cell"))
    assert all(
        cell_by_vec_id[vec_id] in probed_cells[query_id]
        for query_id, _, vec_id, _ in top_k
    )
    assert (
        sum(index.sizes[cell_ids].sum() for cell_ids in probed_cells.values())
        < len(query_rows) * len(data) / 6
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    df = documents(spark, [(1, [1]), (2, [2])], VECTORS_SCHEMA)
    assert (
        top_inner_products(df, df.limit(0), 1).count()
        == top_inner_products(df.limit(0), df, 1).count()
        == 0
    )


def test_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(spark):
    data = [(1, [1 << 31, 1]), (2, [1 << 31, 2]), (3, [1 << 31, 3])]
    result = top_inner_products(
        documents(spark, data, VECTORS_SCHEMA),
        documents(spark, data, VECTORS_SCHEMA),
        10,
    )
    assert sorted_tuples(result) == reference_top_k(data, data, 10)


def test_non_finite_components_become_null(spark):
    df = documents(
        spark,
        [(1, [-0.0001, 0.5, math.nan, math.inf, None])],
        "vec_id long, embedding array<float>",
    )
    assert df.select(quantize("embedding", 1024)).first()[0] == [
        -1,
        512,
        None,
        None,
        None,
    ]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(make_clustered_vectors(1, 400))
    assert sorted(tree.point[tree.child_count == 0]) == list(range(400))
    for node in np.flatnonzero(tree.radius > 0):
        children = tree.children(np.array([node]))
        points = tree.vectors[tree.point[children]]
        distances = np.linalg.norm(points[:, None] - points, axis=2)
        assert (
            tree.point[children[0]] == tree.point[node]
            and distances[0].max() <= tree.radius[node] + 1e-9
        )
        assert (
            tree.radius[children].max()
            <= tree.radius[node] / BASE
            < distances[np.triu_indices(len(points), 1)].min()
        )


def test_average_query_visits_less_than_one_of_twelve_clusters(monkeypatch):
    queries = CoverTree(make_clustered_vectors(2, 200))
    data = CoverTree(make_clustered_vectors(3, 5_000))
    visited = []
    original_children = data.children
    monkeypatch.setattr(
        data,
        "children",
        lambda nodes: visited.append(original_children(nodes)) or visited[-1],
    )
    assert len(list(search(queries, data, 10))) == 200
    assert sum(map(len, visited)) < 200 * 5_000 / 12
