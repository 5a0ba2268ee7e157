"""Seismic zones: connected grid cells with at least as many events as the average active cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.geo import grid_cell, has_valid_coordinates
from tremorlake.operators.graph import connected_components
from tremorlake.scratch import materialize_observed

CELLS_PER_DEGREE = 4
# (row, column) offsets for four of the eight neighbours; adjacency is symmetric, so the rest are implied.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _cell_id_expr(row_offset: int = 0, column_offset: int = 0) -> str:
    grid_width = 360 * CELLS_PER_DEGREE
    return f"(cell_y + {row_offset}) * {grid_width} + pmod(cell_x + {column_offset}, {grid_width})"


def seismic_zones(events: DataFrame) -> DataFrame:
    """Assign each dense cell to a zone, identified by the zone's southernmost, then westernmost, cell."""
    cell_y, cell_x = grid_cell(CELLS_PER_DEGREE)
    cell_counts = (
        events.where(has_valid_coordinates())
        .groupBy(cell_y.alias("cell_y"), cell_x.alias("cell_x"))
        .count()
    )
    cells, (active_cell_count, total_events) = materialize_observed(
        cell_counts, F.count("*"), F.sum("count")
    )
    dense_cells = cells.where(
        F.col("count") * active_cell_count >= (total_events or 0)
    ).withColumn("node", F.expr(_cell_id_expr()))
    neighbour_ids_sql = ", ".join(
        _cell_id_expr(*offset) for offset in _NEIGHBOUR_OFFSETS
    )
    edges = dense_cells.selectExpr(
        "node AS a", f"explode(array({neighbour_ids_sql})) AS b"
    ).join(dense_cells.selectExpr("node AS b"), "b", "left_semi")
    # Window partitions are bounded: a zone cannot exceed the grid, which has about a million cells.
    zone_window = Window.partitionBy(F.coalesce("component", "node"))
    first_cell = F.min(F.struct("cell_y", "cell_x")).over(zone_window)
    return dense_cells.join(connected_components(edges), "node", "left").select(
        "cell_y",
        "cell_x",
        F.col("count").alias("events"),
        first_cell["cell_y"].alias("zone_y"),
        first_cell["cell_x"].alias("zone_x"),
        F.count("*").over(zone_window).alias("zone_cells"),
        F.sum("count").over(zone_window).alias("zone_events"),
    )
