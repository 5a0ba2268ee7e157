"""Star schema definition: the five marts, their upstream tables, and their join keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.keys import KEY_ATTRIBUTES
from tremorlake.models import dimensions
from tremorlake.models.fact import fact_seismic_event
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.validity import VALIDITY_COLUMNS
from tremorlake.places.gazetteer import PlaceDescriber
from tremorlake.sources.schemas import LOAD_TIME_COLUMN
from tremorlake.sources.upserts import IS_UPDATE_COLUMN, UpsertSpec

FACT = "fact_seismic_event"
AUDIT_COLUMNS = (*VALIDITY_COLUMNS, LOAD_TIME_COLUMN)
# Metadata columns that some marts store only to support incremental refresh.
REFRESH_COLUMNS = ("source_updated", "source_id", IS_UPDATE_COLUMN)


@dataclass(frozen=True)
class Mart:
    """A mart's key column, upstream staging tables, and optional upsert spec for refreshes."""

    key: str
    parents: tuple[str, ...]
    upserts: UpsertSpec | None = None


MARTS = {
    "dim_date": Mart("date_key", ()),
    "dim_event_classification": Mart(
        "event_class_key", ("event_classification", "magnitude_types")
    ),
    "dim_location": Mart(
        "location_key",
        ("location",),
        UpsertSpec("location", dimensions.SOURCE_ROW_COLUMNS),
    ),
    "dim_alert_status": Mart("alert_status_key", ("alert_status",)),
    FACT: Mart("event_key", ("seismic_event",)),
}
DIMENSIONS = {name: mart for name, mart in MARTS.items() if name != FACT}
DIMENSION_ATTRIBUTES = tuple(
    name for mart in DIMENSIONS.values() for name in KEY_ATTRIBUTES.get(mart.key, ())
)


def derive_mart(
    spark: SparkSession,
    name: str,
    staged_dfs: Mapping[str, DataFrame],
    describe: PlaceDescriber,
) -> DataFrame:
    """Build one mart from its upstream staging models and, if needed, the magnitude lookup."""
    builders: dict[str, Callable[..., DataFrame]] = {
        "dim_date": lambda: dimensions.dim_date(spark),
        "dim_event_classification": dimensions.dim_event_classification,
        "dim_location": lambda locations_df: dimensions.dim_location(
            locations_df, describe
        ),
        "dim_alert_status": dimensions.dim_alert_status,
        FACT: fact_seismic_event,
    }
    return builders[name](*[staged_dfs[parent] for parent in MARTS[name].parents])


def derive_marts(
    spark: SparkSession, staged_dfs: Mapping[str, DataFrame], describe: PlaceDescriber
) -> dict[str, DataFrame]:
    return {name: derive_mart(spark, name, staged_dfs, describe) for name in MARTS}


def join_star(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to its four dimensions. Accepts either marts or their views.

    Hashed keys can collide because attribute values may contain the separator. If the fact table
    still has `DIMENSION_ATTRIBUTES`, they are added to the join keys, so collisions don't affect the result.
    """
    joined_df = marts[FACT].drop(*AUDIT_COLUMNS)
    for name, mart in DIMENSIONS.items():
        extra_keys = [
            column
            for column in KEY_ATTRIBUTES.get(mart.key, ())
            if column in marts[FACT].columns
        ]
        joined_df = lookup_join(
            joined_df,
            marts[name].drop(*AUDIT_COLUMNS, *REFRESH_COLUMNS),
            [mart.key, *extra_keys],
        )
    return joined_df
