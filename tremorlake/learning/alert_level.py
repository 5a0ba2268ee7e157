"""Predict the alert level from an event's measurements with a decision tree.

Shaking intensity is the strongest predictor, but events without an alert level often lack an intensity too,
so missing intensities are first imputed from magnitude and depth. The features are then binned, and the
tree is trained on the distinct examples, weighted by event count. This keeps the size of the training
set bounded regardless of the size of the catalogue.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.attributes import ALERT_LEVELS, alert_rank
from tremorlake.functions.times import to_epoch_ms
from tremorlake.learning import intensity
from tremorlake.scratch import materialize, materialize_observed

TEST_START = datetime(2026, 10, 1)
TREE_DEPTH = 10
# Minimum leaf size, both as a count and as a fraction of the training events.
MIN_LEAF_EVENTS, MIN_LEAF_SHARE = 30, 0.004

# Each feature's SQL expression, scaled to a bin width of 1, and the range it is clipped to.
_FEATURE_SPECS = (
    ("shaking * 10", 0, 120),
    ("int(mmi IS NULL)", 0, 1),
    ("cdi / 2", 0, 6),
    ("mag", 4, 10),
    ("depth / 70", 0, 4),
    ("log10(felt + 1D)", 0, 5),
    ("tsunami", 0, 1),
)
# Large enough for the tree to consider a split at every bin of every feature.
_MAX_BINS = 256


def predict_alerts(
    events_df: DataFrame, test_start: datetime = TEST_START
) -> DataFrame:
    """Return each event with its `split`, its `label` if it has one, and the `predicted` alert level.

    All models are fitted on the labelled events before `test_start`; later events are held out.
    """
    split = (
        F.when(F.col("level").isNull(), "unlabelled")
        .when(F.col("time") >= to_epoch_ms(test_start), "test")
        .otherwise("train")
    )
    is_train = F.col("split") == "train"
    examples_df, (train_count, *moments) = materialize_observed(
        events_df.withColumn("level", alert_rank() - 1).select(
            "id",
            split.alias("split"),
            "level",
            "mmi",
            "cdi",
            "mag",
            "depth",
            "felt",
            "tsunami",
        ),
        F.count(F.when(is_train, 1)),
        *intensity.regression_moments(among=is_train),
    )
    examples_df = examples_df.withColumn(
        "shaking", F.coalesce("mmi", intensity.fitted_intensity(moments))
    )
    if train_count:
        model = _fit(examples_df.where(is_train), train_count)
        scored_df = model.transform(
            examples_df.withColumn(
                "features", array_to_vector(F.array(*_binned_features()))
            )
        )
    else:
        scored_df = examples_df.withColumn("prediction", F.lit(0))
    return scored_df.select(
        "id",
        "split",
        _level_name("level", "label"),
        _level_name("prediction", "predicted"),
    )


def _binned_features() -> list[Column]:
    """Return the bin index of each feature, or -1 where the value is null."""
    return [
        F.expr(
            f"nvl2({feature_sql}, floor(least(greatest({feature_sql}, {low}), {high})), -1D) AS step_{index}"
        )
        for index, (feature_sql, low, high) in enumerate(_FEATURE_SPECS)
    ]


def _fit(train_df: DataFrame, train_count: int) -> DecisionTreeClassificationModel:
    weighted_df = materialize(train_df.groupBy(*_binned_features(), "level").count())
    classifier = DecisionTreeClassifier(
        labelCol="level",
        weightCol="count",
        maxDepth=TREE_DEPTH,
        maxBins=_MAX_BINS,
        minWeightFractionPerNode=min(
            max(MIN_LEAF_EVENTS / train_count, MIN_LEAF_SHARE), 0.1
        ),
        seed=0,
    )
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(ALERT_LEVELS)}}
    features = array_to_vector(F.array(*weighted_df.columns[: len(_FEATURE_SPECS)]))
    return classifier.fit(
        weighted_df.withMetadata("level", label_metadata).withColumn(
            "features", features
        )
    )


def _level_name(index_col: str, output_col: str) -> Column:
    return F.get(F.lit(list(ALERT_LEVELS)), F.col(index_col).cast("int")).alias(
        output_col
    )
