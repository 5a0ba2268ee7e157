"""Self-tests for the business rules, run before a release modifies any table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession

from tremorlake.functions import attributes
from tremorlake.places import parsing
from tremorlake.session import create_small_df


@dataclass(frozen=True)
class RuleExamples:
    """Test cases for a rule. `cases` maps rows with schema `inputs` to the expected values of `outputs`."""

    inputs: str
    outputs: Callable[[], list[Column]]
    cases: dict[tuple, tuple]


def _alert_columns() -> list[Column]:
    flags = attributes.alert_status_attributes()
    return [
        attributes.alert_rank(),
        attributes.review_flag(),
        flags["tsunami_flag"],
        flags["felt_by_human_flag"],
    ]


EXAMPLES = {
    "magnitude bands": RuleExamples(
        "mag double",
        lambda: [attributes.magnitude_band()],
        {
            (None,): (None,),
            (4.99,): (None,),
            (5.0,): ("Moderate",),
            (5.99,): ("Moderate",),
            (6.0,): ("Strong",),
            (7.0,): ("Major",),
            (8.0,): ("Great",),
            (9.0,): ("Extreme",),
            (11.0,): ("Extreme",),
        },
    ),
    "alert flags": RuleExamples(
        "alert string, status string, tsunami int, felt int",
        _alert_columns,
        {
            ("green", "automatic", 0, 0): (1, "N", "N", "N"),
            ("RED", "Reviewed", 1, 1): (4, "Y", "Y", "Y"),
            (" red", "deleted", 2, -1): (None, None, "N", "N"),
            (None, None, None, None): (None, None, "N", "N"),
        },
    ),
    "place patterns": RuleExamples(
        "place string",
        lambda: [parsing.distance_text("place"), parsing.direction("place")],
        {
            ("12 km NNE of Avo, Bel",): ("12 km", "NNE"),
            ("7 km from Avo",): ("7 km", None),
            ("12km NNE of Avo",): (None, None),
            ("Avo Sea",): (None, None),
        },
    ),
}


def find_failing_examples(spark: SparkSession) -> list[str]:
    """Return a failure message for each example whose actual output differs from the expected output."""
    failures = []
    for name, examples in EXAMPLES.items():
        results = (
            create_small_df(spark, examples.cases, examples.inputs)
            .select(examples.outputs())
            .collect()
        )
        failures += [
            f"{name}: {input_row} gives {tuple(actual)}, not {expected}"
            for (input_row, expected), actual in zip(
                examples.cases.items(), results, strict=True
            )
            if tuple(actual) != expected
        ]
    return failures
