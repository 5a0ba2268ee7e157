"""Grid-based spatiotemporal proximity joins.

Events have a unit vector (x, y, z) and an epoch `time`. Space and time are bucketed into grid cells. Each
event is assigned to one cell, each centre is replicated to the few cells that overlap its search bounds, and
an equi-join on the cell produces each nearby pair exactly once. Larger cells need less replication and
smaller cells need fewer comparisons, so the cell size is chosen based on event density.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.geo import AXES, km_to_chord, squared_chord
from tremorlake.operators.joins import never_broadcast
from tremorlake.operators.skew import (
    SHARES_PER_PARTITION,
    GroupSizes,
    estimate_group_sizes,
    key_hash,
    max_group_rows,
)
from tremorlake.session import get_shuffle_partitions, create_small_df

CENTRE_PREFIX = "centre_"

# Candidate cell scales, coarsest first. A cell's duration is scale * the bounds' time span, and its
# width is 4 * scale * the bounds' distance.
_SCALES = (4, 1)
# Approximate cost of shuffling and sorting one extra copy of a centre, measured in comparisons.
_COPY_COST = 150
# Each row in a cell is compared with many others, so cells are split at a fraction of the group row limit.
_PAIRING_COST = 50
# Padding added to the bounds when listing overlapping cells; far larger than any floating-point error.
_EPSILON = 1e-9


@dataclass(frozen=True)
class ProximityBounds:
    """Inclusive search bounds: within `km` of a centre, and from `earliest_ms` to `latest_ms` after it."""

    km: float
    earliest_ms: int
    latest_ms: int

    @property
    def chord(self) -> float:
        return km_to_chord(self.km)

    @property
    def span_ms(self) -> int:
        return self.latest_ms - self.earliest_ms + 1

    def holds(self) -> Column:
        """Return a predicate that checks whether a joined event is within the bounds of its centre."""
        in_time_range = F.expr(
            f"time - {CENTRE_PREFIX}time BETWEEN {self.earliest_ms} AND {self.latest_ms}"
        )
        return in_time_range & (squared_chord(CENTRE_PREFIX) <= self.chord * self.chord)


@dataclass(frozen=True)
class Grid:
    """A grid of cubic cells with side length `edge` and duration `span_ms`, offset by `shift` cells."""

    edge: float
    span_ms: int
    shift: float = 0.0

    def cell(self) -> Column:
        """Return the coordinates of the row's cell."""
        indexes = [f"{self._index(axis, self.edge)} AS {axis}" for axis in AXES]
        return F.expr(
            f"struct({', '.join(indexes)}, {self._index('time', self.span_ms)} AS time)"
        )

    def place(self, events_df: DataFrame) -> DataFrame:
        """Add `cell`, a hash of the row's cell coordinates."""
        return events_df.withColumn("cell", F.xxhash64(self.cell()))

    def cover(self, centres_df: DataFrame, bounds: ProximityBounds) -> DataFrame:
        """Explode each centre into one row per `cell` that overlaps its bounds."""
        margin = f"{bounds.chord + _EPSILON!r}D"
        ranges = {
            axis: (f"{axis} - {margin}", f"{axis} + {margin}", self.edge)
            for axis in AXES
        }
        ranges["time"] = (
            f"time + {bounds.earliest_ms}",
            f"time + {bounds.latest_ms}",
            self.span_ms,
        )
        exploded_df = centres_df
        for axis, (low, high, cell_size) in ranges.items():
            indexes = f"sequence({self._index(low, cell_size)}, {self._index(high, cell_size)})"
            exploded_df = exploded_df.selectExpr(
                "*", f"explode({indexes}) AS _cell_{axis}"
            )
        return exploded_df.select(
            *centres_df.columns,
            F.xxhash64(*[f"_cell_{axis}" for axis in ranges]).alias("cell"),
        )

    def copies(self, bounds: ProximityBounds) -> float:
        """Return the replication factor: the average number of rows `cover` produces per centre."""
        return (1 + 2 * bounds.chord / self.edge) ** len(AXES) * (
            1 + bounds.span_ms / self.span_ms
        )

    def finer(self) -> Grid:
        return Grid(self.edge / 4, math.ceil(self.span_ms / 4))

    def _index(self, expr: str, cell_size: float) -> str:
        return f"floor(({expr}) / {float(cell_size)!r}D + {self.shift!r}D)"


@dataclass(frozen=True)
class ProximityJoin:
    """A join plan for fixed bounds, built by `over` for a catalogue and reusable for any subset of it."""

    reach: ProximityBounds
    grid: Grid
    sizes: GroupSizes

    @classmethod
    def over(cls, catalog_df: DataFrame, bounds: ProximityBounds) -> ProximityJoin:
        """Return the cheapest plan, skipping finer grids whose replication cost alone rules them out."""
        plans = []
        for scale in _SCALES:
            grid = Grid(4 * scale * bounds.chord, math.ceil(scale * bounds.span_ms))
            if all(plan.cost > grid.copies(bounds) * _COPY_COST for plan in plans):
                plans.append(
                    cls(bounds, grid, estimate_cell_sizes(grid.place(catalog_df)))
                )
        return min(plans, key=lambda plan: plan.cost)

    @property
    def cost(self) -> float:
        """The estimated cost per centre, measured in comparisons."""
        return self.grid.copies(self.reach) * (_COPY_COST + self.sizes.crowding)

    @property
    def is_crowded(self) -> bool:
        """Whether the comparison cost exceeds the replication cost."""
        return self.sizes.crowding > _COPY_COST

    def join(
        self,
        events_df: DataFrame,
        centres_df: DataFrame,
        predicate: str = "true",
        how: str = "inner",
    ) -> DataFrame:
        """Join each event to the centres whose bounds contain it. Centre columns are prefixed with `centre_`."""
        condition = F.expr(predicate) & self.reach.holds()
        return cell_join(
            self.grid.place(events_df),
            self.cover(centres_df),
            self.sizes,
            condition,
            how,
        )

    def join_sides(
        self,
        events_df: DataFrame,
        centres_df: DataFrame,
        filter_cols: Sequence[str],
        predicate: str,
    ) -> DataFrame:
        """Like `join`, for a predicate whose only event columns are the low-cardinality `filter_cols`.

        When cells are dense, the predicate is first evaluated against each cell's distinct `filter_cols`
        values. A centre is then compared only with events whose values satisfy it.
        """
        if not self.is_crowded:
            return self.join(events_df, centres_df, predicate)
        indexed_df = self.grid.place(events_df)
        cell_values_df = indexed_df.select("cell", *filter_cols).distinct()
        replicated_df = (
            never_broadcast(self.cover(centres_df))
            .join(cell_values_df, "cell")
            .where(predicate)
        )
        indexed_df, replicated_df = (
            df.withColumn("cell", F.xxhash64("cell", *filter_cols))
            for df in (indexed_df, replicated_df)
        )
        return cell_join(
            indexed_df,
            replicated_df.drop(*filter_cols),
            estimate_cell_sizes(indexed_df),
            self.reach.holds(),
        )

    def cover(self, centres_df: DataFrame) -> DataFrame:
        """Replicate each centre to every `cell` that overlaps its bounds, and prefix its columns."""
        return self.grid.cover(centres_df, self.reach).toDF(
            *[CENTRE_PREFIX + name for name in centres_df.columns], "cell"
        )


def estimate_cell_sizes(indexed_df: DataFrame) -> GroupSizes:
    return estimate_group_sizes(
        indexed_df, ["cell"], 2 * _rows_per_salt(indexed_df), work="pairs"
    )


def cell_join(
    indexed_df: DataFrame,
    replicated_df: DataFrame,
    sizes: GroupSizes,
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Join on `cell`. For hot cells, salt `indexed_df` and copy the `replicated_df` rows to every salt value."""
    if sizes.hot:
        spark = indexed_df.sparkSession
        rows_per_salt = _rows_per_salt(indexed_df)
        max_salts = SHARES_PER_PARTITION * get_shuffle_partitions(spark)
        salt_counts = [
            (key, min(max_salts, math.ceil(size / rows_per_salt)))
            for key, size in sizes.hot.items()
        ]
        # Safe to broadcast: there are at most four hot cells per shuffle partition.
        salt_counts_df = F.broadcast(
            create_small_df(spark, salt_counts, "_hot bigint, _salts int")
        )
        indexed_df = _add_salt(
            indexed_df,
            salt_counts_df,
            F.pmod(F.hash(*indexed_df.columns), F.col("_salts")),
        )
        replicated_df = _add_salt(
            replicated_df, salt_counts_df, F.expr("explode(sequence(0, _salts - 1))")
        )
    replicated_df = never_broadcast(replicated_df.withColumnRenamed("cell", "_covered"))
    return indexed_df.join(
        replicated_df, F.expr("cell = _covered") & condition, how
    ).drop("cell", "_covered")


def _rows_per_salt(df: DataFrame) -> int:
    return max(1, max_group_rows(df.sparkSession) // _PAIRING_COST)


def _add_salt(df: DataFrame, salt_counts_df: DataFrame, salt: Column) -> DataFrame:
    return (
        df.join(salt_counts_df, key_hash(["cell"]) == F.col("_hot"), "left")
        .fillna({"_salts": 1})
        .withColumn("_salt", salt)
        .withColumn("cell", F.xxhash64("cell", "_salt"))
        .select(df.columns)
    )
