"""Exact top-k maximum inner product search, using cover trees over both the queries and the data.

The data is partitioned into cells, each with a centre and a covering radius. A query first probes its most
promising cell, which gives a lower bound on its k-th score. It then probes only the cells that can reach that bound.

A cell's vectors and queries are split into blocks of bounded size. Each task indexes one block of each (a tile) and
runs a dual-tree traversal. It emits only the top `k` per query, and a final ranking merges the results. Only the
centres are broadcast, and duplicate vectors are distributed across their cell's blocks like any other rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tremorlake.llm.cells import CellIndex, as_matrix, build_cell_index
from tremorlake.llm.cover_tree import CoverTree, search
from tremorlake.scratch import materialize, materialize_counted

BLOCK_ROWS = 8192


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x). Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(scale * value))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` highest-scoring matches per query as (query_id, rank, vec_id, score).

    Both inputs need (vec_id, vector), where `vector` is an integer array; other columns are ignored.
    Ties are broken by the smaller vec_id, and `exclude_self` skips matches with the query's own id. Shorter
    vectors are zero-padded. Rows with a null id, vector or component are dropped, as are duplicate rows.
    When several vectors share an id, the highest-scoring pair is used. If either input is empty, so is the result.
    A score that overflows 64 bits raises an error.
    """
    cells = build_cell_index(*materialize_counted(_valid_vectors(data)), block_rows)
    queries = materialize(
        _valid_vectors(queries).withColumn(
            "cells", F.array(cells.most_promising("vector"))
        )
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, exclude_self)

    def probe_cells(query_df: DataFrame) -> DataFrame:
        return _group_into_tiles(query_df, cells, block_rows).applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )

    initial_top_k = materialize(_rank_top_k(probe_cells(queries), k))
    lower_bounds = initial_top_k.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("floor")
    )
    remaining_cells = F.array_except(cells.reaching("vector", "floor"), "cells")
    second_pass_queries = materialize(
        queries.join(lower_bounds, "vec_id", "left").withColumn(
            "cells", remaining_cells
        )
    )
    return _rank_top_k(
        initial_top_k.drop("rank").unionByName(probe_cells(second_pass_queries)), k
    )


def _valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda component: component.isNotNull()
    )
    return (
        df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .where(is_valid)
        .distinct()
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    best_scores = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        best_scores.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _group_into_tiles(
    queries: DataFrame, cells: CellIndex, block_rows: int
) -> GroupedData:
    """Pair every data block with every query block in the same cell. `queries` has (vec_id, vector, cells)."""
    probes = queries.select("vec_id", "vector", F.explode("cells").alias("cell"))
    sizes = {"query": np.zeros_like(cells.sizes), "data": cells.sizes}
    for cell, count in probes.groupBy("cell").count().collect():
        sizes["query"][cell] = count
    num_blocks = {
        side: F.lit(np.ceil(counts / block_rows).astype(np.int32))[F.col("cell")]
        for side, counts in sizes.items()
    }

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        block = (
            (F.pmod(F.xxhash64("vector", "vec_id"), num_blocks[this_side]) + 1)
            .cast("int")
            .alias(this_side)
        )
        other_block = F.explode(F.sequence(F.lit(1), num_blocks[other_side])).alias(
            other_side
        )
        side = F.lit(this_side).alias("side")
        return df.where(num_blocks[other_side] > 0).select(
            "vec_id", "vector", "cell", side, block, other_block
        )

    tiled_df = assign_tiles(probes, "query", "data").unionByName(
        assign_tiles(cells.members, "data", "query")
    )
    return tiled_df.groupBy("cell", "query", "data")


def _search_tile(tile: pa.Table, k: int, exclude_self: bool) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    vectors = as_matrix(tile["vector"].combine_chunks())
    is_query = tile["side"].to_numpy() == "query"
    query_ids = ids[is_query]
    queries = vectors[is_query]
    data_ids = ids[~is_query]
    data = vectors[~is_query]
    matches_by_query = {query_id: {} for query_id in query_ids.tolist()}
    if len(queries) and len(data):
        query_tree = CoverTree(queries)
        data_tree = CoverTree(data)
        exact_dtype = (
            np.int64
            if query_tree.norms.max() * data_tree.norms.max() < 2.0**62
            else object
        )
        # Over-fetch so that k distinct ids remain after dropping duplicate ids and self-matches.
        num_candidates = k + exclude_self + len(data_ids) - len(np.unique(data_ids))
        for query, points in search(query_tree, data_tree, num_candidates):
            points = (
                points[data_ids[points] != query_ids[query]] if exclude_self else points
            )
            scores = data[points].astype(exact_dtype) @ queries[query].astype(
                exact_dtype
            )
            matches = matches_by_query[query_ids[query]]
            for idx in np.lexsort((data_ids[points], -scores))[:num_candidates]:
                vec_id, score = int(data_ids[points[idx]]), int(scores[idx])
                matches[vec_id] = max(score, matches.get(vec_id, score))
    rows = [
        {"query_id": query_id, "vec_id": vec_id, "score": score}
        for query_id, matches in matches_by_query.items()
        for vec_id, score in sorted(
            matches.items(), key=lambda pair: (-pair[1], pair[0])
        )[:k]
    ]
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))
    )
