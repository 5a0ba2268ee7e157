"""Predict the country of a place string, using the extraction service's past replies as training data.

The model is a lookup table of the majority label for each suffix (`ending`) seen in training. An unseen suffix
takes the label of the most similar known one, which it either contains as whole words or differs from by a
typo. Fuzzy matching uses an equi-join on shared variants, which avoids pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.text import blank_to_null
from tremorlake.operators.joins import lookup_join, never_broadcast
from tremorlake.operators.latest import top_rows
from tremorlake.places.parsing import ending
from tremorlake.places.replies import clean_replies
from tremorlake.scratch import materialize

HOLDOUT_INTERVAL = 5
MIN_VARIANT_LENGTH = 4

# The suffix itself and all of its single-character deletions.
_DELETION_VARIANTS_SQL = "transform(sequence(0, length(ending)), at -> left(ending, at) || substring(ending, at + 2))"
# The leading and trailing word n-grams of the suffix.
_PHRASES_SQL = """
    flatten(transform(
        sequence(1, size(split(ending, ' '))),
        words -> array(substring_index(ending, ' ', words), substring_index(ending, ' ', -words))))
"""


def held_out() -> Column:
    """Return a predicate for the replies held out from training to evaluate the model."""
    return F.col("reply_id") % HOLDOUT_INTERVAL == 0


def build_labelled_examples(replies: DataFrame) -> DataFrame:
    """Return (reply_id, place, label) for each parseable reply. The label is null if the reply has no country."""
    answered_replies = clean_replies(replies.where("place IS NOT NULL")).where(
        "answered"
    )
    return answered_replies.select(
        "reply_id", "place", blank_to_null("country").alias("label")
    )


def _top_label_per_key(df: DataFrame, key: str, *primary_order: Column) -> DataFrame:
    return top_rows(
        df,
        [key],
        [*primary_order, F.desc("votes"), F.asc_nulls_first("label")],
        1,
        "rank",
    ).drop("rank")


def fit(training_df: DataFrame) -> DataFrame:
    """Return the model as (ending, label, votes) rows, with the majority label for each suffix."""
    label_counts = training_df.groupBy(ending("place").alias("ending"), "label").agg(
        F.count("*").alias("votes")
    )
    return materialize(_top_label_per_key(label_counts, "ending"))


def predict(model: DataFrame, places: DataFrame) -> DataFrame:
    """Return (place, predicted_country) for each distinct non-null place."""
    places = places.where("place IS NOT NULL").select(
        "place", ending("place").alias("ending")
    )
    unseen_suffixes = (
        places.select("ending").distinct().join(model, "ending", "left_anti")
    )
    known_variants = _top_label_per_key(
        model.selectExpr(
            f"explode({_DELETION_VARIANTS_SQL}) AS variant", "label", "votes"
        ),
        "variant",
    )
    fuzzy_matches = (
        unseen_suffixes.selectExpr(
            "ending",
            f"explode(concat({_DELETION_VARIANTS_SQL}, {_PHRASES_SQL})) AS variant",
        )
        .where(F.length("variant") >= MIN_VARIANT_LENGTH)
        .join(never_broadcast(known_variants), "variant")
    )
    labels = model.unionByName(
        _top_label_per_key(fuzzy_matches, "ending", F.length("variant").desc()).drop(
            "variant"
        )
    )
    return lookup_join(places.distinct(), labels, ["ending"]).selectExpr(
        "place", "label AS predicted_country"
    )
