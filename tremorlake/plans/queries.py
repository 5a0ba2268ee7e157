"""Query entry points that run builds against a data directory, each in a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.ingest.revisions import latest_revisions
from tremorlake.models.diff import diff_marts
from tremorlake.models.marts import MARTS, derive_marts
from tremorlake.models.presentation import (
    describe_views,
    open_views,
    publish_views,
    store_marts,
    view_name,
)
from tremorlake.models.staging import stage_all
from tremorlake.places.gazetteer import gazetteer
from tremorlake.plans.build import build
from tremorlake.plans.release import outcomes_to_df, promote, release
from tremorlake.quality.raw import clean_events, passes_fact_checks
from tremorlake.quality.suites import VIEW_CHECKS, record_checks
from tremorlake.scratch import materialize
from tremorlake.session import run_concurrently, create_small_df
from tremorlake.sources.inputs import read_inputs
from tremorlake.sources.warehouse import ENVIRONMENTS, Warehouse


def warehouse_build(spark: SparkSession, data_dir: str, env: str = "dev") -> DataFrame:
    """Ingest, rebuild and check every layer, and return the row count of each stored object."""
    landing_df, raw_df, audit_df = read_inputs(
        spark, data_dir, "quake_landing", "quake_raw", "ingest_audit"
    )
    responses_df, magnitude_types_df, countries_df = read_inputs(
        spark, data_dir, "feed_responses", "magnitude_types", "countries"
    )
    warehouse = Warehouse.scratch(
        spark, env, landing=landing_df, main=raw_df, audit=audit_df
    )
    return build(
        warehouse, responses_df, magnitude_types_df, gazetteer(countries_df)
    ).inventory()


def warehouse_build_gated(
    spark: SparkSession, data_dir: str, fail_fast: bool = False
) -> DataFrame:
    """Run a release build, skipping nodes downstream of a failed table, and return each node's outcome."""
    raw_df, magnitude_types_df, countries_df = read_inputs(
        spark, data_dir, "quake_raw", "magnitude_types", "countries"
    )
    report = release(
        Warehouse.scratch(spark, main=raw_df),
        magnitude_types_df,
        gazetteer(countries_df),
        fail_fast=fail_fast,
    )
    return report.to_frame(spark)


def warehouse_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and run a quality-gated build in dev, test and prod in order, stopping at the first failure.

    Each environment is seeded with the events that pass all checks. Dev receives an empty feed.
    """
    raw_df, audit_df, responses_df = read_inputs(
        spark, data_dir, "quake_raw", "ingest_audit", "feed_responses"
    )
    magnitude_types_df, countries_df = read_inputs(
        spark, data_dir, "magnitude_types", "countries"
    )
    dev = Warehouse.scratch(
        spark,
        main=materialize(clean_events(raw_df).where(passes_fact_checks())),
        audit=audit_df,
    )
    stages = [
        (
            dev.environment(env),
            responses_df.limit(0) if env == dev.env else responses_df,
        )
        for env in ENVIRONMENTS
    ]
    return outcomes_to_df(
        spark, promote(stages, magnitude_types_df, lambda _: gazetteer(countries_df))
    )


def published_views_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release events that pass the fact checks, then all cleaned events. Report a new session's views after each."""
    raw_df, magnitude_types_df, countries_df = read_inputs(
        spark, data_dir, "quake_raw", "magnitude_types", "countries"
    )
    events_df = materialize(clean_events(raw_df))
    warehouse = Warehouse.scratch(spark)
    build_by_version = {}
    rows = []
    for build_number, main_df in enumerate(
        [events_df.where(passes_fact_checks()), events_df], 1
    ):
        release(
            Warehouse(
                spark, warehouse.root, name=warehouse.name, origins={"main": main_df}
            ),
            magnitude_types_df,
            gazetteer(countries_df),
        )
        # Reopen under a different name so that no entries from the build session are reused, even in a shared catalog.
        reopened = Warehouse(
            spark.newSession(),
            warehouse.root,
            name=f"{warehouse.name}_after_{build_number}",
        )
        versions = open_views(reopened)
        counts = run_concurrently(
            reopened.spark,
            {mart: reopened.spark.table(view_name(mart)).count for mart in versions},
        )
        build_by_mart = {
            mart: build_by_version.setdefault(version, build_number)
            for mart, version in versions.items()
        }
        rows += [
            (build_number, view_name(mart), build_by_mart.get(mart), counts.get(mart))
            for mart in MARTS
        ]
    return create_small_df(
        spark,
        rows,
        "after_build int, view_name string, shown_build int, row_count bigint",
    )


def marts_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows that would be added, removed or changed by applying each event's latest revision."""
    raw_df, landing_df = read_inputs(spark, data_dir, "quake_raw", "quake_landing")
    magnitude_types_df, countries_df = read_inputs(
        spark, data_dir, "magnitude_types", "countries"
    )
    merged_df = materialize(latest_revisions(raw_df, landing_df))
    describer = gazetteer(countries_df)
    staged = (
        {**stage_all(main_df), "magnitude_types": magnitude_types_df}
        for main_df in (raw_df, merged_df)
    )
    return diff_marts(*(derive_marts(spark, tables, describer) for tables in staged))


def _build_and_publish(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, dict[str, DataFrame]]:
    raw_df, magnitude_types_df, countries_df = read_inputs(
        spark, data_dir, "quake_raw", "magnitude_types", "countries"
    )
    warehouse = Warehouse.scratch(spark)
    marts = derive_marts(
        spark,
        {**stage_all(raw_df), "magnitude_types": magnitude_types_df},
        gazetteer(countries_df),
    )
    return warehouse, publish_views(warehouse, store_marts(warehouse, marts))


def presentation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, publish and check a view for each, and return a summary of the views."""
    warehouse, views = _build_and_publish(spark, data_dir)
    record_checks(warehouse, views, VIEW_CHECKS)
    return describe_views(views)


def checks_presentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, publish their views, and return the result of each check on the views."""
    warehouse, views = _build_and_publish(spark, data_dir)
    return record_checks(warehouse, views, VIEW_CHECKS).drop("checked_at")
