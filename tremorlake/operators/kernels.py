"""The only inherently sequential step, run within a task on a bounded number of rows.

This module is pickled by value, so executors don't need the package installed. It must not import
anything from the package.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sweep_tile(tile: pd.DataFrame, chord: float, span_ms: int) -> pd.DataFrame:
    """Return the events in a tile that a greedy pass in `rank` order is guaranteed to select.

    An event is selected unless a nearby, better-ranked selected event suppresses it. Boundary events (`inner`
    is false) may have neighbours outside the tile, so they and any events they might suppress stay undecided.
    """
    tile = tile.sort_values("time")
    times = tile["time"].to_numpy()
    points = tile[["x", "y", "z"]].to_numpy()
    window_starts = np.searchsorted(times, times - span_ms, side="left")
    window_ends = np.searchsorted(times, times + span_ms, side="right")
    is_undecided = ~tile["inner"].to_numpy()
    is_suppressed = np.zeros(len(tile), dtype=bool)
    selected_indices = []
    for index in np.argsort(tile["rank"].to_numpy()):
        if is_suppressed[index]:
            continue
        window = slice(window_starts[index], window_ends[index])
        is_nearby = ((points[window] - points[index]) ** 2).sum(axis=1) <= chord * chord
        if is_undecided[index]:
            is_undecided[window] |= is_nearby
        else:
            is_suppressed[window] |= is_nearby
            selected_indices.append(index)
    return tile.iloc[selected_indices]
