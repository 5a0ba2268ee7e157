"""The top level of a distributed cover tree, which partitions vectors into cells by nearest centre."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.arrays import sizes_to_offsets
from tremorlake.llm.cover_tree import EPSILON
from tremorlake.scratch import materialize

# Limits on the number of centres, which are sent to every task, and on the sample they are selected from.
MAX_CELLS = 1024
SAMPLE_ROWS_PER_CELL = 8


def as_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding the shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pad_to_same_width(
    vectors: pa.ListArray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    points = as_matrix(vectors, centres.shape[1]).astype(np.float64)
    return points, np.pad(centres, [(0, 0), (0, points.shape[1] - centres.shape[1])])


@dataclass(frozen=True)
class CellIndex:
    """Materialized (vec_id, vector, cell) `members`. Cell i has `sizes[i]` vectors within `radii[i]` of its centre."""

    members: DataFrame
    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    def most_promising(self, query: Column | str) -> Column:
        """Return the cell whose centre has the highest inner product with `query`."""
        centres = self.centres

        def find_best_cell(vectors: pa.Array) -> pa.Array:
            queries, padded_centres = _pad_to_same_width(vectors, centres)
            return pa.array((queries @ padded_centres.T).argmax(axis=1), pa.int32())

        return F.arrow_udf(find_best_cell, "int")(query)

    def reaching(self, query: Column | str, min_score: Column | str) -> Column:
        """Return the cells whose score upper bound is at least `min_score`, or all cells if it is null."""
        centres, radii = self.centres, self.radii

        def find_candidate_cells(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            queries, padded_centres = _pad_to_same_width(vectors, centres)
            widened_radii = radii + EPSILON * (
                np.linalg.norm(padded_centres, axis=1) + radii
            )
            upper_bounds = queries @ padded_centres.T + np.outer(
                np.linalg.norm(queries, axis=1), widened_radii
            )
            is_candidate = (
                upper_bounds
                >= min_scores.cast(pa.float64(), safe=False)
                .fill_null(-math.inf)
                .to_numpy()[:, None]
            )
            return pa.ListArray.from_arrays(
                sizes_to_offsets(is_candidate.sum(axis=1)),
                pa.array(is_candidate.nonzero()[1], pa.int32()),
            )

        return F.arrow_udf(find_candidate_cells, "array<int>")(query, min_score)


def build_cell_index(df: DataFrame, row_count: int, rows_per_cell: int) -> CellIndex:
    """Assign each of the `row_count` materialized (vec_id, vector) rows to the cell of its nearest centre.

    Only the centres come from a sample. The radii are computed over all rows, so sampling affects pruning
    efficiency but never the search results.
    """
    centres = _select_centres(
        df, row_count, max(1, min(MAX_CELLS, math.ceil(row_count / rows_per_cell)))
    )

    def assign_nearest_cell(vectors: pa.Array) -> pa.Array:
        points, padded_centres = _pad_to_same_width(vectors, centres)
        cell_ids = (
            np.einsum("ij,ij->i", padded_centres, padded_centres)
            - 2 * points @ padded_centres.T
        ).argmin(axis=1)
        distances = np.linalg.norm(points - padded_centres[cell_ids], axis=1)
        return pa.StructArray.from_arrays(
            [cell_ids.astype(np.int32), distances], ["cell", "distance"]
        )

    assignment = F.arrow_udf(
        assign_nearest_cell, "struct<cell: int, distance: double>"
    )("vector")
    members = materialize(
        df.withColumn("place", assignment).select("vec_id", "vector", "place.*")
    )
    radii = np.zeros(len(centres))
    sizes = np.zeros(len(centres), np.int64)
    for cell, radius, size in (
        members.groupBy("cell").agg(F.max("distance"), F.count("*")).collect()
    ):
        radii[cell], sizes[cell] = radius, size
    return CellIndex(members.drop("distance"), centres, radii, sizes)


def _select_centres(df: DataFrame, row_count: int, max_centres: int) -> np.ndarray:
    """Select centres from a sample by farthest-first traversal (Gonzalez, 1985)."""
    row_hash = F.xxhash64("vec_id", "vector")
    sample_size = SAMPLE_ROWS_PER_CELL * max_centres
    sample = (
        df.where(row_hash % max(1, row_count // (2 * sample_size)) == 0)
        .orderBy(row_hash)
        .limit(sample_size)
        .toArrow()
    )
    if not len(sample):
        return np.zeros((1, 0))
    points = as_matrix(sample["vector"].combine_chunks()).astype(np.float64)
    centre_indices = []
    min_distances = np.full(len(points), np.inf)
    while len(centre_indices) < max_centres and min_distances.any():
        centre_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[centre_indices[-1]], axis=1)
        )
    return points[centre_indices]
