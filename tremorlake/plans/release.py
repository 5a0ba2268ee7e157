"""Release build that validates each table before it is used downstream.

A table whose parent did not pass is skipped and keeps its previous contents. Marts follow write-audit-publish:
each is written as a candidate and committed only after its checks pass. If a mart fails, analysts in every
session still see the last valid version, and the candidate stays in the table's directory for inspection.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tremorlake.ingest.load import Feed, ingest
from tremorlake.models.marts import MARTS, derive_mart
from tremorlake.models.presentation import publish_views, view_name
from tremorlake.models.staging import STAGING_MODELS, stage_all
from tremorlake.operators.joins import union_all
from tremorlake.places.gazetteer import PlaceDescriber
from tremorlake.plans.selftest import find_failing_examples
from tremorlake.quality.suites import ALL_CHECKS, record_checks
from tremorlake.session import run_concurrently, create_small_df
from tremorlake.sources.tables import WriteResult
from tremorlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

# Tables in the same tier don't depend on each other, so they are built concurrently.
_TIERS = (
    (
        "magnitude_types",
        *STAGING_MODELS,
        *[name for name, mart in MARTS.items() if not mart.parents],
    ),
    tuple(name for name, mart in MARTS.items() if mart.parents),
)
_TABLES = tuple(node for tier in _TIERS for node in tier)
_NODES = (*_TABLES, *map(view_name, MARTS))


@dataclass(frozen=True)
class NodeOutcome:
    """Build outcome of a table or view. Counts are None for skipped nodes."""

    status: str
    failed_checks: int | None = None
    row_count: int | None = None


@dataclass(frozen=True)
class ReleaseReport:
    """Outcomes by table or view name, plus the 'main' outcome and status message if ingestion ran."""

    outcomes: dict[str, NodeOutcome]
    message: str | None = None

    @property
    def failed(self) -> list[str]:
        """Names of the tables that failed a check."""
        return [
            node for node, outcome in self.outcomes.items() if outcome.status == FAILED
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(node, *astuple(outcome)) for node, outcome in self.outcomes.items()]
        return create_small_df(
            spark,
            rows,
            "node string, status string, failed_checks int, row_count bigint",
        )


def release(
    warehouse: Warehouse,
    magnitude_types: DataFrame,
    describer: PlaceDescriber,
    *,
    feed: Feed | None = None,
    fail_fast: bool = False,
) -> ReleaseReport:
    """Ingest `feed` if given, then rebuild from the main table. `fail_fast` stops at the first failed table."""
    spark = warehouse.spark
    if failing_examples := find_failing_examples(spark):
        raise RuntimeError(
            "The business rules fail their examples:\n" + "\n".join(failing_examples)
        )
    outcomes = dict.fromkeys(_NODES, NodeOutcome(SKIPPED))
    message = None
    if feed is not None:
        message = ingest(warehouse, feed).message
        logger.info("Ingest into %s: %s", warehouse.env, message)
        outcomes["main"] = NodeOutcome(PASSED, 0, warehouse.main.read().count())
    staging_dfs = {
        "magnitude_types": magnitude_types,
        **stage_all(warehouse.main.read()),
    }
    stored_dfs: dict[str, DataFrame] = {}
    commits: dict[str, Callable[[], DataFrame]] = {}

    def write_node(node: str) -> WriteResult:
        if node in staging_dfs:
            return warehouse.table("staging", node).replace(staging_dfs[node])
        result, commits[node] = warehouse.table("marts", node).propose(
            derive_mart(spark, node, stored_dfs, describer)
        )
        return result

    def is_ready(node: str) -> bool:
        return node in staging_dfs or all(
            outcomes[parent].status == PASSED for parent in MARTS[node].parents
        )

    for tier in [(node,) for node in _TABLES] if fail_fast else _TIERS:
        write_results = run_concurrently(
            spark, {node: partial(write_node, node) for node in tier if is_ready(node)}
        )
        stored_dfs |= {node: result.rows for node, result in write_results.items()}
        failure_counts = _count_failed_checks(
            warehouse, list(write_results), stored_dfs
        )
        for node, result in write_results.items():
            outcomes[node] = NodeOutcome(
                FAILED if failure_counts[node] else PASSED,
                failure_counts[node],
                result.count,
            )
            if node in MARTS and not failure_counts[node]:
                stored_dfs[node] = commits[node]()
                publish_views(warehouse, {node: stored_dfs[node]})
                outcomes[view_name(node)] = outcomes[node]
        if fail_fast and failure_counts:
            break
    return ReleaseReport(outcomes, message)


def promote(
    environments: Iterable[tuple[Warehouse, Feed | None]],
    magnitude_types: DataFrame,
    describer_factory: Callable[[Warehouse], PlaceDescriber],
    *,
    fail_fast: bool = False,
) -> dict[str, ReleaseReport]:
    """Run `release` for each environment and its feed in order, skipping the rest after the first failure."""
    reports = {}
    for warehouse, feed in environments:
        if any(report.failed for report in reports.values()):
            nodes = _NODES if feed is None else (*_NODES, "main")
            reports[warehouse.env] = ReleaseReport(
                dict.fromkeys(nodes, NodeOutcome(SKIPPED))
            )
        else:
            describer = describer_factory(warehouse)
            reports[warehouse.env] = release(
                warehouse, magnitude_types, describer, feed=feed, fail_fast=fail_fast
            )
    return reports


def outcomes_to_df(
    spark: SparkSession, reports: Mapping[str, ReleaseReport]
) -> DataFrame:
    """Convert the result of `promote` to a DataFrame with one row per environment and node."""
    dfs_by_env = {env: report.to_frame(spark) for env, report in reports.items()}
    return union_all(
        df.selectExpr(f"'{env}' AS environment", "*") for env, df in dfs_by_env.items()
    )


def _count_failed_checks(
    warehouse: Warehouse, nodes: list[str], tables: dict[str, DataFrame]
) -> Counter[str]:
    """Count failed checks per node, excluding foreign key checks against skipped dimensions."""
    if not nodes:
        return Counter()
    suites = {
        node: [
            check
            for check in ALL_CHECKS[node]
            if check.parent is None or check.parent in tables
        ]
        for node in nodes
    }
    return Counter(
        row.model
        for row in record_checks(warehouse, tables, suites)
        .where("NOT passed")
        .collect()
    )
