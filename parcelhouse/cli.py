"""The command line through which a scheduler runs the jobs. A run whose checks fail exits with status 1."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark import SparkConf
from pyspark.sql import SparkSession

from parcelhouse.catalog import discover_queries
from parcelhouse.jobs import (
    daily,
    exports,
    features,
    incremental,
    ingest,
    maintenance,
    quality,
    staging,
    warehouse,
)
from parcelhouse.sources import formats, layouts
from parcelhouse.sources.landing import EVENT_FEED, has_landed_files, read_landed
from parcelhouse.sources.raw import RawTables
from parcelhouse.sources.schemas import RAW_TABLES
from parcelhouse.sources.tables import Table
from parcelhouse.streaming import sinks
from parcelhouse.streaming.messages import read_messages
from parcelhouse.streaming.runner import landed_event_stream, start_stream

FACT_UPDATES = {
    "new-deliveries": incremental.extend_delivery_facts,
    "new-events": incremental.extend_event_facts,
    "changed-deliveries": incremental.apply_delivery_changes,
}

# Each stream's source and sink.
STREAMS = {
    "ingest": (read_messages, sinks.StreamTable),
    "distinct": (read_messages, sinks.DistinctMessages),
    "dead-letters": (read_messages, sinks.DeadLetters),
    "merge": (read_messages, sinks.MainEvents),
    "dedup": (read_messages, sinks.DeduplicatedFeed),
    "status": (read_messages, sinks.PackageStatus),
    "hourly": (read_messages, sinks.HourlyCounts),
    "files": (landed_event_stream, sinks.LandedEvents),
}

# The tables that grow by small appends: the raw ones, and that of each stream.
LAYOUTS = {
    "packages": layouts.RAW_PACKAGES,
    "events": layouts.RAW_EVENTS,
    "weather": layouts.RAW_WEATHER,
    **{kind: sink.LAYOUT for kind, (_, sink) in STREAMS.items()},
}

# The parameters of ready-made queries that the command line can set.
QUERY_OPTIONS = {
    "warehouse_dir": "the root of a built warehouse to read instead of the raw tables",
    "package_id": "the package to look up",
    "customer_id": "the customer to look up",
}

MAX_DISPLAY_ROWS = 100


def ingest_packages(spark: SparkSession, args: Namespace) -> None:
    """Load landed package files, keeping the newest row of each package."""
    ingest.ingest_packages(spark, args.landing, args.table, args.run_time)


def ingest_events(spark: SparkSession, args: Namespace) -> None:
    """Append landed scan files, and show the load's validation."""
    table = ingest.ingest_events(spark, args.landing, args.table, args.run_time)
    if has_landed_files(spark, args.landing):
        ingest.validate_event_load(
            table, read_landed(spark, args.landing, EVENT_FEED), args.run_time
        ).show()


def ingest_weather(spark: SparkSession, args: Namespace) -> None:
    """Turn landed weather replies into raw weather rows."""
    ingest.ingest_weather(
        args.landing,
        RawTables(spark, args.raw_dir)["locations"],
        args.table,
        args.run_time,
    )


def load_codes(spark: SparkSession, args: Namespace) -> None:
    """Replace the status and state code tables from CSV files."""
    exports.load_code_lists(spark, args.csv_dir, args.raw_dir)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Restate a range of days of the raw package table from landed files."""
    days = ingest.backfill_packages(
        spark, args.landing, args.table, args.first, args.last, args.run_time
    )
    print("Restated days:", ", ".join(sorted(days)) or "none")


def stage(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the four main staging tables."""
    staging.rebuild_staging(
        RawTables(spark, args.raw_dir), args.staging_dir, args.run_time
    )


def build(spark: SparkSession, args: Namespace) -> quality.CheckRun:
    """Build the warehouse, or some models with their upstream models, and test them."""
    raw = RawTables(spark, args.raw_dir)
    built = warehouse.build_models(
        raw, args.root, args.run_time, args.select, args.incremental, args.full_refresh
    )
    return warehouse.check_models(raw, built, args.root, args.run_time)


def update_facts(spark: SparkSession, args: Namespace) -> None:
    """Bring a fact table up to date without rebuilding it."""
    FACT_UPDATES[args.method](RawTables(spark, args.raw_dir), args.table, args.run_time)


def validate(spark: SparkSession, args: Namespace) -> quality.CheckRun:
    """Hold the raw packages and scans against the load expectations."""
    return quality.validate_loads(
        RawTables(spark, args.raw_dir), args.results_dir, args.run_time
    )


def check(spark: SparkSession, args: Namespace) -> quality.CheckRun:
    """Check the staged tables and publish the report."""
    return quality.check_staging(spark, args.staging_dir, args.alert_dir, args.run_time)


def compute_features(spark: SparkSession, args: Namespace) -> None:
    """Replace the daily feature tables."""
    features.refresh_daily_features(
        spark, args.warehouse_dir, args.feature_dir, args.run_time
    )


def run_day(spark: SparkSession, args: Namespace) -> None:
    """Load, build, check and compute features; the same run time resumes a broken run."""
    sources = RawTables(spark, args.raw_dir)
    stages = daily.run_day(
        sources, args.package_landing, args.event_landing, args.root, args.run_time
    )
    print("Stages run:", ", ".join(stages) or "none, all had finished")


def back_up(spark: SparkSession, args: Namespace) -> None:
    """Export a raw table without loss, one folder per format."""
    exports.back_up(
        RawTables(spark, args.raw_dir)[args.source], args.target_dir, args.formats
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Export all scans, numbered in time order."""
    exports.export_replay(
        RawTables(spark, args.raw_dir)["tracking_events"], args.target_dir
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a stream into its table until no input is left, or for ever with an interval."""
    read, sink_type = STREAMS[args.kind]
    sink = sink_type(spark, args.table)
    rows = read(spark, args.source, args.files_per_batch)
    start_stream(rows, sink, sink.progress_dir, args.interval).awaitTermination()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the many small writes that a stream or frequent loads have made to each day of a table."""
    print(
        f"Compacted {len(maintenance.compact(Table(spark, args.table, LAYOUTS[args.kind])))} days."
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a snapshot or a built warehouse, and show or export its rows."""
    function, options = discover_queries()[args.name], {
        name: vars(args)[name] for name in QUERY_OPTIONS if name in args
    }
    if unknown := options.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' and no '.join(sorted(unknown))}.")
    rows = function(spark, args.data_dir, **options)
    if args.output:
        formats.export(rows, args.output, args.format)
    else:
        rows.show(MAX_DISPLAY_ROWS)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parcelhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *paths: str, timed: bool = True
    ) -> argparse.ArgumentParser:
        purpose = inspect.getdoc(command)
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=purpose, description=purpose
        )
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(path)
        if timed:
            hint = "the job's 'now' in ISO 8601; give a retry the same one (default: the current time)"
            options.add_argument(
                "--run-time",
                type=datetime.fromisoformat,
                default=datetime.now(UTC),
                help=hint,
            )
        return options

    add(ingest_packages, "landing", "table")
    add(ingest_events, "landing", "table")
    add(ingest_weather, "landing", "raw_dir", "table")
    add(load_codes, "csv_dir", "raw_dir", timed=False)
    add(stage, "raw_dir", "staging_dir")
    add(validate, "raw_dir", "results_dir")
    add(check, "staging_dir", "alert_dir")
    add(compute_features, "warehouse_dir", "feature_dir")
    add(run_day, "raw_dir", "package_landing", "event_landing", "root")
    add(replay, "raw_dir", "target_dir", timed=False)
    add(compact, "table", timed=False).add_argument("kind", choices=LAYOUTS)
    add(update_facts, "raw_dir", "table").add_argument("method", choices=FACT_UPDATES)

    options = add(backfill, "landing", "table")
    options.add_argument("first", type=date.fromisoformat)
    options.add_argument("last", type=date.fromisoformat)

    options = add(build, "raw_dir", "root")
    options.add_argument("--select", nargs="+", default=(), metavar="MODEL")
    options.add_argument(
        "--incremental",
        action="store_true",
        help="add only newer rows to the fact tables",
    )
    options.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild every table, finished or not",
    )

    options = add(back_up, "raw_dir", "target_dir", timed=False)
    options.add_argument("--source", choices=RAW_TABLES, default="packages")
    options.add_argument(
        "--formats",
        nargs="+",
        choices=formats.FORMAT_OPTIONS,
        default=tuple(formats.FORMAT_OPTIONS),
    )

    options = add(stream, "source", "table", timed=False)
    options.add_argument("kind", choices=STREAMS)
    options.add_argument(
        "--interval", help="the time between batches, such as '1 minute'"
    )
    options.add_argument("--files-per-batch", type=int)

    options = add(query, "data_dir", timed=False)
    options.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    options.add_argument(
        "--output",
        help="a new folder for all rows; without it the first rows are shown",
    )
    options.add_argument("--format", choices=formats.FORMAT_OPTIONS, default="parquet")
    for name, purpose in QUERY_OPTIONS.items():
        options.add_argument(
            f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, help=purpose
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    settings = SparkConf().setIfMissing("spark.ui.enabled", "false")
    spark = (
        SparkSession.builder.config(conf=settings)
        .appName(f"parcelhouse {args.command.__name__}")
        .getOrCreate()
    )
    checks = args.command(spark, args)
    if checks is None:
        return 0
    checks.results.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0 if checks.passed else 1
