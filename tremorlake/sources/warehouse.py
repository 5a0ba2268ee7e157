"""Warehouse table locations, organised by environment and layer."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tremorlake.folders import ReadOnlyFolder
from tremorlake.functions.times import DAY_MS
from tremorlake.scratch import new_scratch_path
from tremorlake.sources import schemas
from tremorlake.sources.tables import Table
from tremorlake.sources.upserts import IS_UPDATE_COLUMN

ENVIRONMENTS = ("dev", "test", "prod")
LAYERS = ("raw", "staging", "marts", "presentation", "admin")

# Large tables are clustered by event date and sorted by id within each date.
_TABLE_LAYOUTS = {
    ("raw", "main"): (f"floor(time / {DAY_MS})", "id"),
    ("marts", "fact_seismic_event"): ("date_key", "event_id"),
}


class Warehouse:
    """A single warehouse environment, with tables stored under `<root>/<env>/<layer>/<table>`.

    Marts and views are also published to the catalog, in databases `<name>_<env>_<layer>`.
    `origins` provides existing data as the initial rows of 'landing', 'main' or 'audit'.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        env: str = "dev",
        *,
        name: str = "quakes",
        origins: Mapping[str, DataFrame] | None = None,
    ):
        if env not in ENVIRONMENTS:
            raise ValueError(
                f"Unknown environment {env!r}; choose one of {', '.join(ENVIRONMENTS)}."
            )
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"{name!r} can't start the name of a database.")
        self.spark = spark
        self.root = ReadOnlyFolder(spark, root).absolute().rstrip("/")
        self.env = env
        self.name = name
        self._origins = dict(origins or {})

    @classmethod
    def scratch(
        cls, spark: SparkSession, env: str = "dev", **origins: DataFrame
    ) -> Warehouse:
        """Create a warehouse in the shared scratch directory, for runs that must not modify their inputs."""
        name = f"scratch_{uuid.uuid4().hex[:12]}"
        return cls(
            spark, new_scratch_path(spark, "warehouse"), env, name=name, origins=origins
        )

    def environment(self, env: str) -> Warehouse:
        """Return another environment of the same warehouse."""
        return Warehouse(
            self.spark, self.root, env, name=self.name, origins=self._origins
        )

    def folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{self.env}/{_validate_layer(layer)}/{name}"

    def database(self, layer: str) -> str:
        return f"{self.name}_{self.env}_{_validate_layer(layer)}"

    def table(
        self, layer: str, name: str, columns: Mapping[str, str] | None = None
    ) -> Table:
        schema = schemas.to_ddl(columns) if columns else None
        initial_df = self._origins.get(name)
        layout = _TABLE_LAYOUTS.get((layer, name), ())
        return Table(self.spark, self.folder(layer, name), schema, initial_df, layout)

    @property
    def landing(self) -> Table:
        """The landing table, holding the latest non-empty batch."""
        return self.table("raw", "landing", schemas.RAW_SCHEMA)

    @property
    def main(self) -> Table:
        """The main raw table, holding every row loaded so far."""
        return self.table("raw", "main", schemas.RAW_SCHEMA)

    @property
    def merged_main(self) -> Table:
        """The main table with each event's latest revision instead of its first; see `ingest.revisions`."""
        return self.table(
            "raw", "merged_main", {**schemas.RAW_SCHEMA, IS_UPDATE_COLUMN: "boolean"}
        )

    @property
    def audit(self) -> Table:
        """The audit log, with one row per load."""
        return self.table("admin", "audit", schemas.AUDIT_SCHEMA)

    @property
    def clean_rows(self) -> Table:
        """Raw rows that passed validation in the latest quarantine run."""
        return self.table("raw", "clean_rows", schemas.RAW_SCHEMA)

    @property
    def overlong_rows(self) -> Table:
        """Rows quarantined during loading because a string exceeded its column's maximum length."""
        return self.table("raw", "overlong_rows", schemas.RAW_WITH_LINEAGE_SCHEMA)

    @property
    def rejected_responses(self) -> Table:
        """Feed responses that could not be loaded."""
        return self.table(
            "raw",
            "rejected_responses",
            {**schemas.RESPONSES_SCHEMA, "verdict": "string"},
        )


def _validate_layer(layer: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"Unknown layer {layer!r}; choose one of {', '.join(LAYERS)}.")
    return layer
