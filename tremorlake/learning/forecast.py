"""Forecast next week's event count per region with an aftershock triggering model.

The model is a weekly form of the epidemic-type aftershock sequence (ETAS; Ogata, 1988):

    expected events = regional background rate + K * (triggering pressure from the region's earlier events)

An event's triggering pressure scales with magnitude as 10^(alpha * (mag - 5)) and decays by Omori's law with
exponent p, with no cutoff. K, alpha and p are selected by Poisson likelihood. A region's background rate is
estimated from its own events minus the triggered ones, so events are never attributed to another region.

The full history is used, with weights that halve every `half_life_weeks`. Events are aggregated by region and
hour, which avoids a pairwise self-join. Beyond the last year, these bins and the fitting periods double in
length, so the panel size is bounded by the number of grid cells times about sixty periods.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.attributes import MIN_MAGNITUDE, PLAUSIBLE_MAGNITUDES
from tremorlake.functions.geo import grid_cell, has_valid_coordinates
from tremorlake.functions.times import DAY_MS, HOUR_MS, epoch_ms_to_timestamp
from tremorlake.scratch import materialize_counted, materialize_observed
from tremorlake.session import get_shuffle_partitions
from tremorlake.sources.schemas import LOAD_TIME_COLUMN

REGION_DEGREES = 2
WEEK_MS = 7 * DAY_MS
HALF_LIFE_WEEKS = 52
# A longer gap with no events in any region is treated as a recording outage.
MAX_INACTIVE_WEEKS = 26
# Pseudocount added to every region so that no forecast has zero probability.
PRIOR_EVENTS = 0.25
# Omori's c, the search grids for alpha, p and K, and the cap on the triggered fraction of a region's history.
OMORI_DELAY_DAYS = 0.05
PRODUCTIVITIES = (0.0, 0.3, 0.6, 0.9, 1.2)
DECAYS = (1.05, 1.3, 1.6, 2.0)
STRENGTHS = (0.0, *(2 ** (-step / 2) for step in range(14)))
MAX_TRIGGERED_SHARE = 0.95

_REGION_KEY = ["region_lat", "region_lon"]
_KERNEL_PARAM_GRID = list(product(PRODUCTIVITIES, DECAYS))
_WEEKLY_PERIODS = 52


@dataclass(frozen=True)
class Periods:
    """Period i spans `limits[i + 1]` to `limits[i]` weeks before the start of period 0, the forecast week.

    `recorded` is the fraction of each past period during which the catalog was recording.
    """

    limits: list[int]
    weights: list[float]
    recorded: list[float]

    @classmethod
    def of(cls, active_weeks: Iterable[int], half_life_weeks: float) -> Periods:
        """Build the periods from the weeks that have events, where week 0 is the most recent past week."""
        recorded_weeks = {
            week - offset
            for week in active_weeks
            for offset in range(min(week, MAX_INACTIVE_WEEKS) + 1)
        }
        limits = list(range(-1, _WEEKLY_PERIODS + 1))
        while limits[-1] <= max(recorded_weeks, default=0):
            limits.append(2 * limits[-1])
        spans = list(map(range, limits, limits[1:]))
        recorded = [
            len(recorded_weeks.intersection(weeks)) / len(weeks) for weeks in spans
        ]
        return cls(
            limits,
            [0.5 ** (weeks.start / half_life_weeks) for weeks in spans],
            recorded,
        )

    @property
    def exposure(self) -> float:
        """The weighted number of recorded weeks, with a minimum of 1."""
        week_counts = map(len, map(range, self.limits, self.limits[1:]))
        return max(
            1.0,
            sum(
                w * share * n
                for w, share, n in zip(
                    self.weights, self.recorded, week_counts, strict=True
                )
            ),
        )


def forecast_next_week(
    events: DataFrame, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Forecast the event count in the week after the latest event, for each region with any history.

    Triggering can only be fitted if some event follows one from an earlier week in the same region. Otherwise
    `is_fitted` is false, alpha and p are null, and the forecast falls back to the background rate.
    """
    catalog, end_ms = _build_catalog(events)
    return _forecast(catalog, end_ms, half_life_weeks).drop("observed_events")


def backtest(events: DataFrame, half_life_weeks: float = HALF_LIFE_WEEKS) -> DataFrame:
    """Forecast the catalog's last week from earlier data, with the actual counts in `observed_events`.

    Regions whose first event falls in that week are included, with the rate of a region that has no history.
    """
    catalog, end_ms = _build_catalog(events)
    return _forecast(catalog, end_ms - WEEK_MS, half_life_weeks)


def _build_catalog(events: DataFrame) -> tuple[DataFrame, int]:
    """Return plausible events by region and the catalog's end time. Drop events dated after their load time."""
    grid_row, grid_col = grid_cell(1 / REGION_DEGREES)
    is_plausible = has_valid_coordinates() & F.col("mag").between(
        MIN_MAGNITUDE, PLAUSIBLE_MAGNITUDES[1]
    )
    catalog, (max_time_ms,) = materialize_observed(
        events.where(
            is_plausible & (F.col("time") <= F.unix_millis(LOAD_TIME_COLUMN))
        ).select(
            (grid_row * REGION_DEGREES).alias("region_lat"),
            (grid_col * REGION_DEGREES).alias("region_lon"),
            "time",
            "mag",
        ),
        F.max("time"),
    )
    return catalog, (max_time_ms or 0) + 1


def _forecast(catalog: DataFrame, start_ms: int, half_life_weeks: float) -> DataFrame:
    bins, (active_weeks,) = materialize_observed(
        _bin_events(catalog, start_ms), F.collect_set("week")
    )
    periods = Periods.of(active_weeks, half_life_weeks)
    has_earlier_event = F.expr("period > 0 AND pressures[0] > 0")
    panel, informative_count = materialize_counted(
        _build_panel(bins, periods), has_earlier_event
    )
    kernel_index, strength = (
        _fit(panel.where("period > 0"), periods) if informative_count else (0, 0.0)
    )
    alpha, decay = (
        _KERNEL_PARAM_GRID[kernel_index] if informative_count else (None, None)
    )
    background, triggered = _rates(F.lit(kernel_index), F.lit(strength), periods)
    return panel.where("period = 0").select(
        *_REGION_KEY,
        epoch_ms_to_timestamp(F.lit(start_ms)).alias("week_start"),
        ((F.col("past_events") + PRIOR_EVENTS) / periods.exposure).alias(
            "mean_weekly_events"
        ),
        background.alias("background_events"),
        triggered.alias("triggered_events"),
        (background + triggered).alias("expected_events"),
        (-F.expm1(-background - triggered)).alias("chance_of_any"),
        F.lit(informative_count > 0).alias("is_fitted"),
        F.lit(alpha).cast("double").alias("productivity_alpha"),
        F.lit(decay).cast("double").alias("omori_p"),
        "observed_events",
    )


def _bin_events(catalog: DataFrame, start_ms: int) -> DataFrame:
    """Aggregate counts and productivities by region and age. Events from `start_ms` on get week -1 and period 0."""
    productivities_sql = ", ".join(
        f"sum(pow(10, {alpha} * (mag - {MIN_MAGNITUDE})))" for alpha in PRODUCTIVITIES
    )
    return (
        catalog.withColumn("age_ms", start_ms - 1 - F.col("time"))
        .withColumn("week", F.floor(F.col("age_ms") / WEEK_MS))
        .withColumn(
            "doublings",
            F.expr(
                f"if(week < {_WEEKLY_PERIODS}, 0, length(bin(week div {_WEEKLY_PERIODS})))"
            ),
        )
        .withColumn(
            "own_period", F.expr(f"int(least(week + 1, {_WEEKLY_PERIODS}) + doublings)")
        )
        .groupBy(
            *_REGION_KEY,
            "week",
            "own_period",
            F.expr(f"shiftright(age_ms div {HOUR_MS}, doublings) AS bin"),
        )
        .agg(
            F.count("*").alias("events"),
            (F.avg("age_ms") / DAY_MS).alias("age_days"),
            F.expr(f"array({productivities_sql}) AS productivities"),
        )
    )


def _lookup_by_period(values: Iterable[float], offset: int = 0) -> Column:
    return F.expr(
        f"array({', '.join(f'{value}D' for value in values)})[period + {offset}]"
    )


def _build_panel(bins: DataFrame, periods: Periods) -> DataFrame:
    """Build one row per region for period 0 and each period with events, with weighted totals of its history."""
    start_lag, end_lag = (
        (F.col("age_days") - 7 * _lookup_by_period(periods.limits, offset))
        / OMORI_DELAY_DAYS
        for offset in (1, 0)
    )
    omori_shares = F.array(
        *[
            F.pow(1 + start_lag, 1 - decay) - F.pow(1 + end_lag, 1 - decay)
            for decay in DECAYS
        ]
    )
    pressures_sql = ", ".join(
        f"coalesce(sum(productivities[{PRODUCTIVITIES.index(alpha)}] * shares[{DECAYS.index(decay)}]), 0)"
        for alpha, decay in _KERNEL_PARAM_GRID
    )
    observed_events = F.expr(
        "sum(if(period = own_period, events, 0)) AS observed_events"
    )
    region_window = f"OVER (PARTITION BY {', '.join(_REGION_KEY)})"
    past_pressures_sql = ", ".join(
        f"sum(weight * recorded * pressures[{i}]) {region_window}"
        for i in range(len(_KERNEL_PARAM_GRID))
    )
    # The time span bounds the number of bins per region, so shuffle by region once, before the explode.
    return (
        bins.repartition(get_shuffle_partitions(bins.sparkSession), *_REGION_KEY)
        .withColumn("period", F.expr("explode(sequence(0, own_period))"))
        .withColumn(
            "shares", F.when(F.col("period") < F.col("own_period"), omori_shares)
        )
        .groupBy(*_REGION_KEY, "period")
        .agg(observed_events, F.expr(f"array({pressures_sql}) AS pressures"))
        .withColumns(
            {
                "weight": _lookup_by_period(periods.weights),
                "recorded": _lookup_by_period(periods.recorded),
            }
        )
        .withColumn(
            "past_events",
            F.expr(f"sum(if(period > 0, weight * observed_events, 0)) {region_window}"),
        )
        .withColumn("past_pressures", F.expr(f"array({past_pressures_sql})"))
        .where("period = 0 OR observed_events > 0")
    )


def _rates(
    kernel_index: Column, strength: Column, periods: Periods
) -> tuple[Column, Column]:
    """Return the weekly background rate and the expected triggered event count for a panel row."""
    past_events = F.col("past_events")
    past_pressure = F.col("past_pressures")[kernel_index]
    strength = F.least(
        strength, F.try_divide(MAX_TRIGGERED_SHARE * past_events, past_pressure)
    )
    return (
        past_events - strength * past_pressure + PRIOR_EVENTS
    ) / periods.exposure, strength * F.col("pressures")[kernel_index]


def _fit(history: DataFrame, periods: Periods) -> tuple[int, float]:
    """Grid-search for the maximum likelihood and return the index of the best (alpha, p) pair and K.

    Every candidate's expected total for a region matches the observed total, so only periods with events affect
    the ranking. A region's weight grows logarithmically with its event count, so one swarm cannot dominate the fit.
    """
    background, triggered = _rates(F.col("shape"), F.col("strength"), periods)
    event_weight = F.log(2 + F.col("past_events")) / (1 + F.col("past_events"))
    best_params = (
        history.withColumn(
            "votes", event_weight * F.col("weight") * F.col("observed_events")
        )
        .withColumn(
            "weeks",
            _lookup_by_period(periods.limits, 1) - _lookup_by_period(periods.limits),
        )
        .withColumn(
            "shape", F.explode(F.sequence(F.lit(0), F.lit(len(_KERNEL_PARAM_GRID) - 1)))
        )
        .withColumn("strength", F.explode(F.lit(list(STRENGTHS))))
        .groupBy("shape", "strength")
        .agg(
            F.round(
                F.sum(F.col("votes") * F.log(background * F.col("weeks") + triggered)),
                6,
            ).alias("likelihood")
        )
        .orderBy(F.desc("likelihood"), "strength", "shape")
        .first()
    )
    return best_params["shape"], best_params["strength"]
