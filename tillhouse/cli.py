"""The command line that a scheduler or an operator starts the jobs with."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.exchange import master_keys, product_export
from tillhouse.governance import masking, territories
from tillhouse.models import (
    baskets,
    demand,
    recommendations,
    segments,
    step_durations,
    stock_risk,
)
from tillhouse.plans import backfill, bronze, builds
from tillhouse.plans.model import StoredTables, open_tables
from tillhouse.plans.workflow import daily_workflow, warehouse_contents
from tillhouse.reports import estimates, ingestion, operations, quality, sales, stores
from tillhouse.session import build_session
from tillhouse.settings import DEFAULT_SETTINGS, Settings, load_settings
from tillhouse.sources import schemas
from tillhouse.sources.archive import FEED_TABLES, Archive
from tillhouse.sources.csv_feeds import CsvFeed, load_evolving_feed
from tillhouse.sources.feeds import LandingFeeds, Feeds
from tillhouse.sources.tables import CsvExport, LogTable
from tillhouse.streaming.dedup import UniqueOrders
from tillhouse.streaming.merges import LiveOrderVelocity, LiveSales, LiveStock
from tillhouse.streaming.running import await_queries
from tillhouse.streaming.stock_match import StockMatches
from tillhouse.telemetry import capture, flows, health, views
from tillhouse.telemetry.audit import AuditLog
from tillhouse.telemetry.steps import time_query
from tillhouse.warehouse import LAYER_BY_TABLE, Warehouse

Job = Callable[[SparkSession, str, Settings], DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """The functions `run_<name>(spark, location, settings)` of the modules, by name."""
    functions = (item for module in modules for item in vars(module).items())
    return {
        name.removeprefix("run_"): function
        for name, function in functions
        if name.startswith("run_")
    }


BUILDS = _discover_jobs(builds, backfill)
REPORTS = {
    **_discover_jobs(sales, stores, operations, ingestion, quality, estimates),
    **_discover_jobs(
        flows, health, views, masking, territories, product_export, master_keys
    ),
    **_discover_jobs(
        baskets, demand, recommendations, segments, step_durations, stock_risk
    ),
    "capture_watermark": capture.run_capture_watermark,
}
LIVE_TABLES = ("sales", "order_velocity", "stock", "unique_orders", "stock_matches")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    settings = (
        load_settings(args.settings, args.environment)
        if args.settings
        else DEFAULT_SETTINGS
    )
    overrides = {
        name: getattr(args, name) for name in ("environment", "location", "landing")
    }
    settings = replace(
        settings, **{name: value for name, value in overrides.items() if value}
    )
    if args.command is _list:
        _list()
    elif settings.location or (args.command in (_report, _build) and args.archive):
        try:
            args.command(
                args, Warehouse.of(spark or build_session(), settings), settings
            )
        except FileNotFoundError as missing:
            raise SystemExit(f"{parser.prog}: {missing}") from None
    else:
        parser.error("give --location, or a settings file that has one")


def _list() -> None:
    """Say what each report and each build gives."""
    for kind, jobs in (("report", REPORTS), ("build", BUILDS)):
        for name, job in jobs.items():
            print(f"{kind:6} {name:26} {job.__doc__.splitlines()[0]}")


def _daily(args: argparse.Namespace, warehouse: Warehouse, settings: Settings) -> None:
    """Refresh all layers, then capture telemetry and publish the tables, whatever came of the refresh."""
    feeds = _get_feeds(args, warehouse, settings)
    try:
        daily_workflow(feeds, warehouse, settings)
    finally:
        _publish(args, warehouse, settings)
    warehouse_contents(warehouse).show(100, truncate=False)


def _ingest(args: argparse.Namespace, warehouse: Warehouse, settings: Settings) -> None:
    """Only load new files and messages into the raw tables. Not while the daily job runs: they share progress."""
    feeds = _get_feeds(args, warehouse, settings)
    with _get_audit_log(warehouse, settings).step(
        "bronze_ingestion", "load_feeds", feeds=args.feed
    ):
        bronze.ingest_streams(
            {feed: feeds.stream(feed) for feed in args.feed or FEED_TABLES},
            warehouse,
            args.every,
        )


def _load(args: argparse.Namespace, warehouse: Warehouse, settings: Settings) -> None:
    """Load the new files of any CSV feed, whose columns may change from file to file, into `feeds/<name>`."""
    table = LogTable(warehouse.spark, warehouse.folder / "feeds" / args.name)
    with _get_audit_log(warehouse, settings).step(
        "bronze_ingestion", f"load_{args.name}"
    ):
        await_queries(
            load_evolving_feed(CsvFeed(args.name, args.folder), table, args.every)
        )


def _build(args: argparse.Namespace, warehouse: Warehouse, settings: Settings) -> None:
    """Build one table by itself from an archive of feeds, into `builds` or, without a location, into scratch space."""
    with _get_audit_log(warehouse, settings).step("builds", args.name):
        _write_or_show(BUILDS[args.name](warehouse.spark, args.archive, settings), args)


def _follow(args: argparse.Namespace, warehouse: Warehouse, settings: Settings) -> None:
    """Bring a live table up to date with the raw tables. Each batch is cleansed with the newest catalog."""
    place = warehouse.spark, warehouse.folder / "live" / args.table, settings
    tables = StoredTables(warehouse, settings)

    def raw(feed: str) -> DataFrame:
        return warehouse[f"bronze_{feed}"].read_stream()

    match args.table:
        case "sales":
            job = LiveSales(*place)
            inputs = (raw("transactions"), raw("orders"), tables)
        case "order_velocity":
            job = LiveOrderVelocity(*place)
            inputs = (raw("orders"), tables)
        case "stock":
            job = LiveStock(*place)
            inputs = (raw("inventory"),)
        case "unique_orders":
            job = UniqueOrders(*place[:2])
            inputs = (raw("orders"),)
        case _:
            job = StockMatches(*place)
            inputs = (raw("orders"), raw("inventory"))
    await_queries(job.follow(*inputs, every=args.every))
    _write_or_show(job.read(), args)


def _capture(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    """Copy new flows from an event log into the audit log."""
    reader = warehouse.spark.read.schema(schemas.to_ddl(schemas.FLOW_EVENT_FIELDS))
    events = (
        reader.parquet(args.events) if args.events else warehouse.read("flow_events")
    )
    appended = capture.capture_flows(
        events, _get_audit_log(warehouse, settings), args.job_id
    )
    print(f"captured {appended.count()} flows")
    if args.replace_views:
        _publish(args, warehouse, settings)


def _report(args: argparse.Namespace, warehouse: Warehouse, settings: Settings) -> None:
    """Run a report or a model on the warehouse, or straight on an archive of feeds."""
    report = partial(
        REPORTS[args.name], warehouse.spark, args.archive or settings.location, settings
    )
    _run_query(report, args, _get_audit_log(warehouse, settings))


def _sql(args: argparse.Namespace, warehouse: Warehouse, settings: Settings) -> None:
    """Run a SQL query on the tables, which are named like dev_gold.fact_sales."""
    catalog.publish_tables(warehouse, settings)
    _run_query(
        partial(warehouse.spark.sql, args.query),
        args,
        _get_audit_log(warehouse, settings),
    )


def _show(args: argparse.Namespace, warehouse: Warehouse, settings: Settings) -> None:
    """Give a table as one user may see it."""
    tables = open_tables(warehouse.spark, settings.location, settings)
    rows = tables[args.table]
    if "store_id" in rows.columns:
        rows = territories.filter_by_user_territory(rows, tables, args.user, args.group)
    _write_or_show(masking.mask_personal_data(rows, args.group, settings), args)


def _grant(args: argparse.Namespace, warehouse: Warehouse, settings: Settings) -> None:
    """Replace the mapping of users to territories with a CSV file of user_email and mapped_region."""
    reader = warehouse.spark.read.schema(schemas.to_ddl(schemas.USER_REGION_FIELDS))
    with _get_audit_log(warehouse, settings).step(
        "governance", "replace_user_mapping", file=args.file
    ):
        mapping = reader.csv(
            args.file, header=True, enforceSchema=False, mode="FAILFAST"
        )
        warehouse["user_region_mapping"].replace(mapping)


def _publish(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    """Register the tables and the audit views in the session's catalog."""
    with _get_audit_log(warehouse, settings).step(
        capture.WORKFLOW_NAME, "publish_tables"
    ):
        catalog.publish_tables(warehouse, settings)


def _export(args: argparse.Namespace, warehouse: Warehouse, settings: Settings) -> None:
    """Write the per-product CSV file and print where it is."""
    tables = StoredTables(warehouse, settings)
    products = tables.current("products")
    export = CsvExport(warehouse.spark, warehouse.folder / product_export.EXPORT_DIR)
    product_export.export_per_product(
        product_export.product_figures(products, tables.sales()), products, export
    )
    print(*export.current_folders())


def _unused(args: argparse.Namespace, warehouse: Warehouse, settings: Settings) -> None:
    """Print the folders of replaced table versions, which may be removed while no job is running."""
    for folder in catalog.unused_folders(warehouse):
        print(folder)


def _get_feeds(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> Feeds:
    if args.archive:
        return Archive(warehouse.spark, args.archive)
    if not settings.landing:
        raise SystemExit(
            "give --archive or --landing, or a settings file that has a landing folder"
        )
    return LandingFeeds(warehouse.spark, settings.landing, settings)


def _get_audit_log(warehouse: Warehouse, settings: Settings) -> AuditLog:
    return AuditLog(warehouse["audit_logs"], settings.environment)


def _run_query(
    query: Callable[[], DataFrame], args: argparse.Namespace, audit: AuditLog
) -> None:
    if args.timed:
        rows, seconds = time_query(audit, args.name, query)
        print(f"{args.name}: {rows} rows in {seconds:.2f} s")
    else:
        _write_or_show(query(), args)


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run the jobs of the retail lakehouse."
    )
    parser.add_argument("--settings", help="a TOML settings file")
    parser.add_argument(
        "--environment", help="the environment to run in, dev by default"
    )
    parser.add_argument("--location", help="the folder of the warehouse")
    parser.add_argument("--landing", help="the folder that files are delivered to")
    commands = parser.add_subparsers(required=True, metavar="command")

    source, running, output, timing = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source.add_argument(
        "--archive", help="read the feeds from this folder of Parquet tables"
    )
    running.add_argument(
        "--every",
        help='keep running, with a batch at this interval, such as "30 seconds"',
    )
    output.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="how many rows to print without --output"
    )
    timing.add_argument(
        "--timed",
        action="store_true",
        help="only time it, and log that to the audit table",
    )

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            parents=shared,
        )
        added.set_defaults(command=run)
        return added

    command(_daily, source)
    command(_ingest, source, running).add_argument(
        "--feed", action="append", choices=FEED_TABLES
    )
    loading = command(_load, running)
    loading.add_argument("name")
    loading.add_argument("folder")
    building = command(_build, output)
    building.add_argument(
        "name", choices=BUILDS, metavar="name", help="one of those that `list` shows"
    )
    building.add_argument(
        "--archive", required=True, help="the folder of Parquet tables to build from"
    )
    command(_follow, running, output).add_argument("table", choices=LIVE_TABLES)
    capturing = command(_capture)
    capturing.add_argument(
        "--events", help="a Parquet event log, by default the warehouse's own"
    )
    capturing.add_argument(
        "--job-id", action="append", help="capture only this job; may be repeated"
    )
    capturing.add_argument(
        "--replace-views",
        action="store_true",
        help="publish the tables and audit views afterwards",
    )
    command(_list)
    reporting = command(_report, source, output, timing)
    reporting.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of those that `list` shows"
    )
    asking = command(_sql, output, timing)
    asking.add_argument("query")
    asking.add_argument(
        "--name", default="ad_hoc", help="what --timed logs the query as"
    )
    showing = command(_show, output)
    showing.add_argument(
        "table",
        choices=[
            name
            for name in LAYER_BY_TABLE
            if name.startswith(("fact_", "dim_", "scd2_"))
        ],
    )
    showing.add_argument("--user", required=True)
    showing.add_argument("--group", action="append", default=[])
    command(_grant).add_argument("file")
    command(_publish)
    command(_export)
    command(_unused)
    return parser
