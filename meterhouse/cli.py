"""Run queries and jobs on building telemetry."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterhouse import catalog
from meterhouse.lake import maintenance, retention
from meterhouse.lake.layout import Lake
from meterhouse.plans.cycle import RefreshCycle
from meterhouse.plans.ingest import catch_up, ingest_continuously
from meterhouse.reports.lookups import service_lookups
from meterhouse.reports.views import WarehouseViews
from meterhouse.session import build_session
from meterhouse.sources import topics
from meterhouse.sources.database import Database
from meterhouse.sources.landing import LandingReader
from meterhouse.warehouse import relational
from meterhouse.warehouse.model import DIM_ASSET, Warehouse
from meterhouse.warehouse.star import build_star


def list_queries(_args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name}: {inspect.getdoc(query).splitlines()[0]}")


def run_query(args: argparse.Namespace) -> None:
    """Run one query and show or save its result."""
    query = catalog.get_all_queries().get(args.name)
    if query is None:
        raise SystemExit(f"There is no query {args.name}; see `meterhouse list`.")
    query_params = inspect.signature(query).parameters
    cli_options = {
        name: getattr(args, name)
        for name in ("output_dir", "as_of", "site_id", "asset_id")
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported_options := sorted(options.keys() - query_params.keys()):
        raise SystemExit(
            f"{args.name} does not take --{unsupported_options[0].replace('_', '-')}."
        )
    if "as_of" in query_params:
        options.setdefault("as_of", datetime.now(UTC))
    result = query(build_session(), args.data_dir, **options)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(args.rows, truncate=False)


def ingest(args: argparse.Namespace) -> None:
    """Stream telemetry messages into the lake's bronze and silver tables."""
    spark = build_session()
    messages = _messages(spark, args)
    lake = Lake(spark, args.lake)
    if args.once:
        with lake.sole_writer():
            catch_up(messages, lake)
    else:
        ingest_continuously(messages, lake)


def cycle(args: argparse.Namespace) -> None:
    """Run one refresh cycle: ingest, gold refresh and energy load."""
    spark = build_session()
    database = Database.configured(spark, args.warehouse) if args.publish else None
    job = RefreshCycle(
        Lake(spark, args.lake), Warehouse(spark, args.warehouse), database
    )
    messages = None if args.no_ingest else _messages(spark, args)
    # Once the warehouse has dimension tables, its facts must reference them.
    master_data_source = (
        job.warehouse
        if job.warehouse.table(DIM_ASSET).exists()
        else LandingReader(spark, args.landing)
    )
    job.run(
        messages, master_data_source.registers(), datetime.now(UTC), args.incremental
    )


def build(args: argparse.Namespace) -> None:
    """Build all warehouse tables from the silver table and the landing folder's master data and events."""
    spark = build_session()
    landing = LandingReader(spark, args.landing)
    lake = Lake(spark, args.lake)
    warehouse = Warehouse(spark, args.warehouse)
    with lake.locked():
        build_star(
            warehouse,
            landing.registers(),
            lake.silver.read(),
            landing.read("device_events"),
            datetime.now(UTC),
        )


def publish(args: argparse.Namespace) -> None:
    """Sync all tables in a warehouse folder to the configured database."""
    spark = build_session()
    relational.publish(
        Warehouse(spark, args.warehouse), Database.configured(spark, args.warehouse)
    )


def lookup(args: argparse.Namespace) -> None:
    """Look up a site or asset in the database that a warehouse folder was published to."""
    views = WarehouseViews.of_database(
        Database.configured(build_session(), args.warehouse)
    )
    service_lookups(views, args.site_id, args.asset_id).show(args.rows, truncate=False)


def backfill(args: argparse.Namespace) -> None:
    """Backfill a range of event dates in silver from bronze."""
    lake = Lake(build_session(), args.lake)
    with lake.locked(), lake.sole_writer():
        maintenance.backfill(lake.bronze.read(), lake.silver, args.first, args.last)


def compact(args: argparse.Namespace) -> None:
    """Compact small files in the silver table."""
    lake = Lake(build_session(), args.lake)
    with lake.locked(), lake.sole_writer():
        maintenance.compact(lake.silver, "telemetry_id")


def expire(args: argparse.Namespace) -> None:
    """Delete old readings from bronze and silver; gold aggregates still include them."""
    retention.expire(
        Lake(build_session(), args.lake), datetime.now(UTC), timedelta(hours=args.hours)
    )


def _messages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.kafka:
        return topics.subscribe(spark, *args.kafka)
    return LandingReader(spark, args.landing).stream("telemetry_messages")


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    kafka_kwargs = {
        "nargs": 2,
        "metavar": ("BROKERS", "TOPIC"),
        "help": "take the messages from a Kafka topic",
    }

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("list", list_queries)

    subparser = add_command("run", run_query, "name", "data_dir")
    subparser.add_argument(
        "--output-dir",
        help="where a job keeps its tables (default: a new shared folder)",
    )
    subparser.add_argument(
        "--as-of",
        type=_parse_utc_timestamp,
        help="the time that counts as now, in UTC (default: now)",
    )
    subparser.add_argument("--site-id", help="answer for one site only")
    subparser.add_argument("--asset-id", help="answer for one asset only")
    subparser.add_argument(
        "--save-to", help="write the whole result to this new Parquet folder"
    )
    subparser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show (default: 20)"
    )

    subparser = add_command("ingest", ingest, "lake")
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", help="take the messages from a landing folder"
    )
    source_group.add_argument("--kafka", **kafka_kwargs)
    subparser.add_argument(
        "--once", action="store_true", help="stop after the messages that are available"
    )

    subparser = add_command("cycle", cycle, "landing", "lake", "warehouse")
    source_group = subparser.add_mutually_exclusive_group()
    source_group.add_argument("--kafka", **kafka_kwargs)
    source_group.add_argument(
        "--no-ingest",
        action="store_true",
        help="leave the messages to a running `ingest`",
    )
    subparser.add_argument(
        "--incremental",
        action="store_true",
        help="redo only the dates that have changed",
    )
    subparser.add_argument(
        "--publish", action="store_true", help="also load the configured database"
    )

    add_command("build", build, "landing", "lake", "warehouse")
    add_command("publish", publish, "warehouse")

    subparser = add_command("lookup", lookup, "warehouse")
    subparser.add_argument(
        "--site-id", help="the site whose daily energy and assets to show"
    )
    subparser.add_argument("--asset-id", help="the asset whose latest reading to show")
    subparser.add_argument(
        "--rows", type=int, default=100, help="how many rows to show (default: 100)"
    )

    subparser = add_command("backfill", backfill, "lake")
    subparser.add_argument("first", type=date.fromisoformat)
    subparser.add_argument("last", type=date.fromisoformat)

    add_command("compact", compact, "lake")

    subparser = add_command("expire", expire, "lake")
    retention_hours = retention.RETENTION / timedelta(hours=1)
    subparser.add_argument(
        "--hours",
        type=float,
        default=retention_hours,
        help="how long after arrival readings are kept",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.action(args)
