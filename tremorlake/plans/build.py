"""The standard build: ingest, then rebuild every layer. Check failures are reported but non-blocking."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tremorlake.ingest.load import Feed, ingest
from tremorlake.models.marts import derive_marts
from tremorlake.models.presentation import publish_views, view_name, write_marts
from tremorlake.models.staging import stage_all, store_staging
from tremorlake.places.gazetteer import PlaceDescriber
from tremorlake.quality.suites import ALL_CHECKS, record_checks
from tremorlake.session import run_concurrently, create_small_df
from tremorlake.sources.tables import WriteResult
from tremorlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildReport:
    """The ingest status message, row counts by layer and object, and all check results."""

    message: str
    row_counts: dict[str, dict[str, int]]
    checks: DataFrame

    def inventory(self) -> DataFrame:
        """Return (layer, object_name, row_count) for every stored object."""
        rows = [
            (layer, *entry)
            for layer, counts in self.row_counts.items()
            for entry in counts.items()
        ]
        return create_small_df(
            self.checks.sparkSession,
            rows,
            "layer string, object_name string, row_count bigint",
        )


def build(
    warehouse: Warehouse,
    feed: Feed,
    magnitude_types_df: DataFrame,
    describer: PlaceDescriber,
) -> BuildReport:
    """Ingest new events from the feed, then overwrite the lookup table, staging tables, marts and views."""
    message = ingest(warehouse, feed).message
    logger.info("Ingest into %s: %s", warehouse.env, message)
    staging = store_staging(
        warehouse,
        {"magnitude_types": magnitude_types_df, **stage_all(warehouse.main.read())},
    )
    marts = write_marts(
        warehouse, derive_marts(warehouse.spark, _rows(staging), describer)
    )
    final_tasks = {
        "checks": partial(record_checks, warehouse, _rows(staging | marts), ALL_CHECKS),
        "views": partial(publish_views, warehouse, _rows(marts)),
        "landing": warehouse.landing.read().count,
        "audit": warehouse.audit.read().count,
    }
    results = run_concurrently(warehouse.spark, final_tasks)
    row_counts = {
        "raw": {"landing": results["landing"], "main": staging["seismic_event"].count},
        "admin": {"audit": results["audit"]},
        "staging": {name: table.count for name, table in staging.items()},
        "marts": {name: table.count for name, table in marts.items()},
        "presentation": {view_name(name): table.count for name, table in marts.items()},
    }
    return BuildReport(message, row_counts, results["checks"])


def _rows(write_results: dict[str, WriteResult]) -> dict[str, DataFrame]:
    return {name: result.rows for name, result in write_results.items()}
