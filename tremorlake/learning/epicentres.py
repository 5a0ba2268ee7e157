"""Cluster epicentres into compact regions with spherical k-means.

Centroids are initialized from a summary of all events: one weighted point per cell of a grid with a bounded
number of cells. They start close to convergence, so only one or two Lloyd iterations over the events are needed.
The result is independent of row order and partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.geo import AXES, has_valid_coordinates, unit_vector
from tremorlake.scratch import materialize

NUM_CLUSTERS = 20
# A centroid has converged when it is within this distance of the mean direction of its events.
TOLERANCE = 0.005

# The unit sphere intersects fewer than 20,000 cubic cells with this edge length.
_INITIAL_CELL_SIZE = 1 / 32
_CELLS_PER_CLUSTER = 10
_RESTARTS, _MAX_PASSES = 6, 100


def cluster_epicentres(
    events_df: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign each event with valid coordinates to the nearest of `num_clusters` centroids."""
    points_df = materialize(
        events_df.where(has_valid_coordinates())
        .withColumns(unit_vector())
        .select("id", *AXES)
    )
    cells, weights = _aggregate_to_grid(points_df, num_clusters)
    centroids = (
        cells
        if len(cells) <= num_clusters
        else _run_lloyd_iterations(
            points_df, _init_centroids(cells, weights, num_clusters)
        )
    )
    if len(centroids) == 0:
        return points_df.selectExpr(
            "id", "0 AS cluster", "0D AS centre_lat", "0D AS centre_lon"
        )
    x, y, z = centroids.T
    centroid_coords = {
        "centre_lat": np.degrees(np.arctan2(z, np.hypot(x, y))),
        "centre_lon": np.degrees(np.arctan2(y, x)),
    }
    return _assign_clusters(points_df, centroids).select(
        "id",
        "cluster",
        *[
            F.get(F.lit(values.tolist()), "cluster").alias(name)
            for name, values in centroid_coords.items()
        ],
    )


def _aggregate_to_grid(
    points_df: DataFrame, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a point and a weight for each occupied cell, refining the grid only while there are too few cells."""
    cell_size = _INITIAL_CELL_SIZE
    while True:
        cells_df = points_df.groupBy(
            *[F.floor(F.col(axis) / cell_size) for axis in AXES]
        ).agg(
            *[
                F.expr(f"{agg_func}({axis})")
                for agg_func in ("min", "max")
                for axis in AXES
            ],
            F.count("*"),
        )
        cell_stats = np.array(sorted(cells_df.collect()), dtype=float).reshape(-1, 10)
        low = cell_stats[:, 3:6]
        high = cell_stats[:, 6:9]
        weights = cell_stats[:, 9]
        if (
            len(cell_stats) >= _CELLS_PER_CLUSTER * num_clusters
            or (high - low).max(initial=0) < 1e-15
        ):
            return _normalize(low + high), weights
        cell_size = (high - low).max() / 6


def _init_centroids(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the lowest-cost centroids from several runs of weighted k-means++ on the grid cells."""
    rng = np.random.default_rng(0)
    runs = []
    for _ in range(_RESTARTS):
        centroids = np.empty((num_clusters, 3))
        min_sq_dists = np.full(len(cells), 4.0)
        for index in range(num_clusters):
            centroids[index] = cells[
                rng.choice(
                    len(cells), p=weights * min_sq_dists / (weights @ min_sq_dists)
                )
            ]
            min_sq_dists = np.minimum(
                min_sq_dists, ((cells - centroids[index]) ** 2).sum(axis=1)
            )
        for _ in range(_MAX_PASSES):
            assignments = (cells @ centroids.T).argmax(axis=1)
            sums = np.column_stack(
                [
                    np.bincount(assignments, weights * coords, num_clusters)
                    for coords in cells.T
                ]
            )
            prev_centroids = centroids
            centroids = _normalize(
                np.where(sums.any(axis=1, keepdims=True), sums, centroids)
            )
            if np.array_equal(centroids, prev_centroids):
                break
        runs.append(
            (weights @ ((cells - centroids[assignments]) ** 2).sum(axis=1), centroids)
        )
    return min(runs, key=lambda run: run[0])[1]


def _run_lloyd_iterations(points_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all events, reseeding an empty cluster with the event farthest from its centroid."""
    for _ in range(_MAX_PASSES):
        assigned_df = _assign_clusters(points_df, centroids)
        sums = {
            row[0]: row[1:]
            for row in assigned_df.groupBy("cluster").sum(*AXES).collect()
        }
        new_centroids = _normalize(
            np.array(
                [sums.get(index, centroid) for index, centroid in enumerate(centroids)]
            )
        )
        empty_clusters = [index for index in range(len(centroids)) if index not in sums]
        if empty_clusters:
            centroids[empty_clusters[0]] = assigned_df.agg(
                F.max(F.struct("distance", *AXES))
            ).first()[0][1:]
        elif np.linalg.norm(new_centroids - centroids, axis=1).max() <= TOLERANCE:
            return centroids
        else:
            centroids = new_centroids
    raise RuntimeError(f"The centres were still moving after {_MAX_PASSES} passes.")


def _assign_clusters(points_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index as `cluster`, and the squared `distance` to it."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow({axis} - ({value!r}D), 2)"
            for axis, value in zip(AXES, centroid, strict=True)
        )
        for centroid in centroids.tolist()
    )
    return (
        points_df.withColumn("distances", F.expr(f"array({distances_sql})"))
        .withColumn("distance", F.array_min("distances"))
        .withColumn("cluster", F.expr("int(array_position(distances, distance)) - 1"))
    )


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
