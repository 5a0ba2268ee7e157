"""Linear regression of shaking intensity on magnitude and depth: mmi = a + b * mag + c * ln(depth + 10).

Least squares needs only means and covariances, which are collected while the events are materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.attributes import is_plausible_magnitude
from tremorlake.scratch import materialize_observed

DEPTH_OFFSET_KM = 10

# A variance or a deviation from perfect correlation below these tolerances is floating-point noise.
_VARIANCE_TOLERANCE = 1e-20
_COLLINEARITY_TOLERANCE = 1e-11


def impute_intensity(events: DataFrame) -> DataFrame:
    """Predict `mmi` for each plausible event by least squares, and impute missing values with the prediction."""
    valid_events, moments = materialize_observed(
        events.where(_is_plausible()).select("id", "mmi", "mag", "depth"),
        *regression_moments(),
    )
    predictions = valid_events.select(
        "id", "mmi", fitted_intensity(moments).alias("predicted_mmi")
    )
    return predictions.withColumn("filled_mmi", F.coalesce("mmi", "predicted_mmi"))


def regression_moments(among: Column | bool = True) -> list[Column]:
    """Return the mean and covariance aggregates over plausible events that have an `mmi` and match `among`."""
    is_training_row = _is_plausible() & F.col("mmi").isNotNull() & among
    mag, depth, mmi = (
        F.when(is_training_row, column)
        for column in (F.col("mag"), _log_depth(), F.col("mmi"))
    )
    pairs = ((mag, mag), (depth, depth), (mag, depth), (mag, mmi), (depth, mmi))
    return [
        F.avg(mag),
        F.avg(depth),
        F.avg(mmi),
        *[F.covar_pop(*pair) for pair in pairs],
    ]


def fitted_intensity(moments: Sequence[float | None]) -> Column:
    """Return the predicted intensity from the `regression_moments` values, or null if the fit is not unique."""
    (
        mean_mag,
        mean_depth,
        mean_mmi,
        var_mag,
        var_depth,
        cov_mag_depth,
        cov_mag_mmi,
        cov_depth_mmi,
    ) = (value or 0.0 for value in moments)
    determinant = var_mag * var_depth - cov_mag_depth**2
    if (
        min(var_mag, var_depth) < _VARIANCE_TOLERANCE
        or determinant < _COLLINEARITY_TOLERANCE * var_mag * var_depth
    ):
        return F.lit(None).cast("double")
    mag_coef = (cov_mag_mmi * var_depth - cov_depth_mmi * cov_mag_depth) / determinant
    depth_coef = (cov_depth_mmi * var_mag - cov_mag_mmi * cov_mag_depth) / determinant
    return F.when(
        _is_plausible(),
        mean_mmi
        + mag_coef * (F.col("mag") - mean_mag)
        + depth_coef * (_log_depth() - mean_depth),
    )


def _is_plausible() -> Column:
    return is_plausible_magnitude() & (F.col("depth") > -DEPTH_OFFSET_KM)


def _log_depth() -> Column:
    return F.log(F.col("depth") + DEPTH_OFFSET_KM)
