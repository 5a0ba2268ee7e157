"""Load, build, check and query an earthquake warehouse."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from pkgutil import resolve_name
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.times import SECOND_MS
from tremorlake.ingest.backfill import replay_daily
from tremorlake.ingest.load import Feed, ingest
from tremorlake.ingest.widths import OverflowPolicy
from tremorlake.models.diff import diff_warehouses
from tremorlake.models.presentation import open_views
from tremorlake.places.extraction import PlaceExtractor, hosted_model, open_reply_store
from tremorlake.places.gazetteer import PlaceDescriber, gazetteer
from tremorlake.plans.build import build
from tremorlake.plans.release import outcomes_to_df, promote
from tremorlake.quality.raw import freshness
from tremorlake.queries import discover_queries, summary
from tremorlake.scratch import temporary_scratch
from tremorlake.session import build_session
from tremorlake.sources.feed import read_feed_files, read_feed_table
from tremorlake.sources.seeds import (
    read_countries,
    read_seed,
    create_standard_magnitude_types,
)
from tremorlake.sources.service import EventService
from tremorlake.sources.warehouse import ENVIRONMENTS, LAYERS, Warehouse
from tremorlake.streaming import events, neighbours
from tremorlake.streaming.feed import ingest_feed
from tremorlake.streaming.marts import build_marts_refresh_job

MAX_DISPLAY_ROWS = 50

# The jobs that follow the main table and need nothing else.
STREAMING_JOBS = {
    "revisions": events.drop_replays,
    "fact": events.upsert_fact,
    "band_windows": events.band_windows,
    "escalations": events.alert_escalations,
    "quality": events.quality_monitor,
    "swarms": neighbours.swarms,
    "aftershocks": neighbours.aftershock_pairs,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tremorlake").setLevel(logging.INFO)
    with temporary_scratch():
        return args.command(args) or 0


def _ingest(args: Namespace) -> None:
    """Load the feed's new events, from the last resume point on."""
    print(
        ingest(
            _open_warehouse(args),
            _open_feed(args),
            step_ms=args.step_ms,
            long_texts=args.long_texts,
        ).message
    )


def _backfill(args: Namespace) -> None:
    """Fill an empty warehouse from archived responses, as one load per day would have."""
    _show_or_write(
        replay_daily(_open_warehouse(args), _responses(args)).orderBy("load_id")
    )


def _build(args: Namespace) -> None:
    """Ingest, then rebuild and check every layer. Failing checks are reported but stop nothing."""
    report = build(
        _open_warehouse(args),
        _open_feed(args),
        _load_magnitude_types(args),
        _describer(args),
    )
    print(report.message)
    _show_or_write(report.inventory().orderBy("layer", "object_name"))


def _refresh(args: Namespace) -> None:
    """Bring the marts of an earlier build up to date with the loads since, without rebuilding them."""
    _show_or_write(
        build_marts_refresh_job(
            _open_warehouse(args), _load_magnitude_types(args), _describer(args)
        ).run(args.every)
    )


def _release(args: Namespace) -> int:
    """Ingest any feed given, then rebuild, skipping what depends on a failed check. Exits with 1 on a failure."""
    feed = (
        _open_feed(args) if args.service or args.feed_files or args.feed_table else None
    )
    stages = [
        (_open_warehouse(args).environment(env), feed)
        for env in (ENVIRONMENTS if args.all_envs else [args.env])
    ]
    reports = promote(
        stages,
        _load_magnitude_types(args),
        partial(_describer, args),
        fail_fast=args.fail_fast,
    )
    _show_or_write(outcomes_to_df(_get_session(args), reports))
    return int(any(report.failed for report in reports.values()))


def _diff(args: Namespace) -> None:
    """Show the mart rows that this environment has gained, lost or changed against another."""
    warehouse = _open_warehouse(args)
    _show_or_write(
        diff_warehouses(warehouse.environment(args.against), warehouse), args.output
    )


def _freshness(args: Namespace) -> None:
    """Warn if a raw table has had no load for more than a day."""
    warehouse = _open_warehouse(args)
    _show_or_write(
        freshness(
            {"landing": warehouse.landing.read(), "main": warehouse.main.read()},
            datetime.now(UTC),
        )
    )


def _compact(args: Namespace) -> None:
    """Gather the many small parts of a table into one. No job may write the table meanwhile."""
    done = _open_warehouse(args).table(args.layer, args.table).compact()
    print(
        f"{done.count} rows rewritten, from {done.files_before} files into {done.files_after}."
    )


def _stream(args: Namespace) -> None:
    """Load feed responses as they arrive."""
    ingest_feed(_open_warehouse(args), _responses(args, streaming=True)).run(args.every)


def _watch(args: Namespace) -> None:
    """Follow the main table with a streaming job, which goes on where it last stopped."""
    warehouse = _open_warehouse(args)
    rows, folder = warehouse.main.follow(warehouse.folder("marts", f"live_{args.job}"))
    if args.job in STREAMING_JOBS:
        job = STREAMING_JOBS[args.job](rows, folder)
    else:
        job = events.build_serious_alerts_job(
            rows, _load_magnitude_types(args), _load_countries(args), folder
        )
    _show_or_write(job.result() if args.peek else job.run(args.every), args.output)


def _sql(args: Namespace) -> None:
    """Run a statement over the presentation views."""
    open_views(_open_warehouse(args))
    _show_or_write(_get_session(args).sql(args.statement), args.output)


def _query(args: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _show_or_write(
        discover_queries()[args.name](_get_session(args), args.data_dir), args.output
    )


def _list(args: Namespace) -> None:
    """Name the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:30} {summary(query)}")


def _get_session(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_get_session(args), args.root, args.env)


def _responses(args: Namespace, *, streaming: bool = False) -> DataFrame:
    if args.feed_files:
        return read_feed_files(_get_session(args), args.feed_files, streaming=streaming)
    return read_feed_table(_get_session(args), args.feed_table, streaming=streaming)


def _open_feed(args: Namespace) -> Feed:
    return EventService(args.service) if args.service else _responses(args)


def _load_magnitude_types(args: Namespace) -> DataFrame:
    return (
        read_seed(_get_session(args), args.seed)
        if args.seed
        else create_standard_magnitude_types(_get_session(args))
    )


def _load_countries(args: Namespace) -> DataFrame:
    if not args.countries:
        raise SystemExit("This command needs --countries.")
    return read_countries(_get_session(args), args.countries)


def _describer(args: Namespace, warehouse: Warehouse | None = None) -> PlaceDescriber:
    if not args.place_model:
        return gazetteer(_load_countries(args))
    model = hosted_model(args.place_model, resolve_name(args.place_model))
    return PlaceExtractor(open_reply_store(warehouse or _open_warehouse(args)), model)


def _show_or_write(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tremorlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Namespace], int | None], *options: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        text = command.__doc__
        added = commands.add_parser(name, help=text, description=text, parents=options)
        added.set_defaults(command=command)
        return added

    warehouse, lookups, model, trigger, output = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--root", required=True, help="the folder that holds all environments"
    )
    warehouse.add_argument("--env", choices=ENVIRONMENTS, default="dev")
    lookups.add_argument(
        "--countries",
        metavar="PATH",
        help="the recognised countries: Parquet, or one per line",
    )
    lookups.add_argument(
        "--seed",
        metavar="CSV",
        help="the magnitude methods; by default the standard ones",
    )
    model.add_argument(
        "--place-model",
        metavar="MODULE:FUNCTION",
        help="connects to a model that describes places",
    )
    trigger.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute' or so",
    )
    output.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows as Parquet instead of showing the first",
    )

    load = add(_ingest, warehouse, _build_feed_parser(live=True))
    load.add_argument(
        "--step-ms",
        type=int,
        default=SECOND_MS,
        help="resume this long after the newest event; negative to overlap",
    )
    load.add_argument(
        "--long-texts",
        choices=get_args(OverflowPolicy),
        default="keep",
        help="for texts beyond their width",
    )
    add(_backfill, warehouse, _build_feed_parser(live=False))
    add(_build, warehouse, _build_feed_parser(live=True), lookups, model)
    add(_refresh, warehouse, lookups, model, trigger)
    gated = add(
        _release,
        warehouse,
        _build_feed_parser(live=True, required=False),
        lookups,
        model,
    )
    gated.add_argument("--fail-fast", action="store_true")
    gated.add_argument(
        "--all-envs",
        action="store_true",
        help="release dev, test and prod in turn, until one fails",
    )
    add(_diff, warehouse, output).add_argument(
        "--against", choices=ENVIRONMENTS, required=True
    )
    add(_freshness, warehouse)
    compact = add(_compact, warehouse)
    compact.add_argument("layer", choices=LAYERS)
    compact.add_argument("table")
    add(_stream, warehouse, _build_feed_parser(live=False), trigger)
    watch = add(_watch, warehouse, lookups, trigger, output)
    watch.add_argument("job", choices=[*STREAMING_JOBS, "alerts"])
    watch.add_argument(
        "--peek", action="store_true", help="only read the result so far"
    )
    add(_sql, warehouse, output).add_argument("statement")
    query = add(_query, output)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("data_dir")
    add(_list)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_feed_parser(*, live: bool, required: bool = True) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    source = options.add_mutually_exclusive_group(required=required)
    source.add_argument(
        "--feed-files", metavar="FOLDER", help="GeoJSON files, one document each"
    )
    source.add_argument(
        "--feed-table", metavar="PATH", help="a Parquet table of archived responses"
    )
    if live:
        source.add_argument(
            "--service", metavar="URL", help="the query endpoint of an event service"
        )
    return options
