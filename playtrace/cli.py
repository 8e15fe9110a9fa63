"""CLI for running pipeline jobs on delivered data and queries on a folder of input tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from playtrace.analysis.views import register_views
from playtrace.catalog import PACKAGES, get_all_queries, get_package_queries
from playtrace.operators.decode import Decoder, with_event_time
from playtrace.plans.deliveries import extract
from playtrace.plans.event_tables import consolidate
from playtrace.plans.feature_tables import FeatureTables
from playtrace.plans.full_run import FullRun
from playtrace.plans.landing import LandingArea, land, read_log
from playtrace.plans.warehouse import Warehouse
from playtrace.rules import SERIES_DAYS, TILT, TiltRule
from playtrace.session import get_or_create_session
from playtrace.sinks.parquet import store
from playtrace.sources.dictionaries import decoder_from_csv
from playtrace.sources.folders import list_files
from playtrace.sources.labels import read_labels
from playtrace.sources.schemas import CONSOLIDATED_SCHEMA, REVISIONS_SCHEMA
from playtrace.streaming.counters import AccountProfiles, DailyCounts, LeaveRateWindows
from playtrace.streaming.ingest import Consolidation, Deduplication, FileLanding
from playtrace.streaming.inputs import read_file_stream, read_log_stream
from playtrace.streaming.sessions import InactivityAlerts, PlaySessions
from playtrace.streaming.tilt_alerts import TiltAlerts

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

EVENT_STREAMS = {
    "consolidation": Consolidation,
    "tilt-alerts": TiltAlerts,
    "daily-counts": DailyCounts,
    "account-profiles": AccountProfiles,
    "play-sessions": PlaySessions,
    "leave-rates": LeaveRateWindows,
    "inactivity-alerts": InactivityAlerts,
}


def extract_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract a folder of archives and ingest their logs and labels."""
    return extract(list_files(spark, args.archives), args.out).log.rows


def land_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a folder of gzip CSV logs to Parquet."""
    files = list_files(spark, args.logs)
    if not args.incremental:
        return land(files, args.out).rows
    landing_area = LandingArea(spark, args.out)
    landing_area.land_pending(files)
    return landing_area.read().rows


def consolidate_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Decode landed logs into one event table using the action and code dictionaries."""
    log = read_log(spark, *args.landed)
    return consolidate(log, _load_decoder(spark, args), f"{args.out}/consolidated")


def features_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the four feature tables and the CSV export from consolidated events."""
    tables = FeatureTables(
        spark, args.out, rule=_build_tilt_rule(args), series_days=args.series_days
    )
    tables.build(
        with_event_time(_read_consolidated(spark, args)),
        read_labels(spark, args.labels),
    )
    tables.export_tilt_csv()
    return tables.summary()


def full_run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run every stage from archives to feature tables, resuming any interrupted run."""
    decoder = _load_decoder(spark, args)
    pipeline = FullRun(
        spark,
        args.archives,
        decoder,
        args.out,
        _build_tilt_rule(args),
        args.series_days,
    )
    pipeline.run()
    return pipeline.labelled_features()


def load_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Initialize a warehouse of log, label and feature tables for incremental updates."""
    warehouse = _build_warehouse(spark, args)
    warehouse.load(read_log(spark, *args.landed), read_labels(spark, args.labels))
    return warehouse.tables.summary()


def update_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a new delivery to a warehouse, recomputing only the affected accounts."""
    warehouse = _build_warehouse(spark, args)
    revisions = (
        spark.read.schema(REVISIONS_SCHEMA).parquet(args.revisions)
        if args.revisions
        else None
    )
    warehouse.update(args.name, read_log(spark, *args.landed), revisions)
    return warehouse.tables.summary()


def sql_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query against the full_data and labels views and the feature tables."""
    if args.features:
        FeatureTables(spark, args.features).publish()
    register_views(_read_consolidated(spark, args), read_labels(spark, args.labels))
    return spark.sql(args.question)


def watch_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on a watched folder, resuming from the checkpoint in --out."""
    if args.job == "landing":
        job = FileLanding(spark, args.out)
        stream = read_file_stream(spark, args.inbox)
    elif args.job == "deduplication":
        job = Deduplication(spark, args.out)
        stream = read_log_stream(spark, args.inbox)
    elif args.actions and args.codes:
        job = EVENT_STREAMS[args.job](spark, args.out)
        stream = _load_decoder(spark, args).events(read_log_stream(spark, args.inbox))
    else:
        raise SystemExit(
            f"{args.job} decodes events, so it needs --actions and --codes"
        )
    job.start(stream, args.every).awaitTermination()
    return job.result()


def query_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the listed queries over a folder of input tables."""
    query = get_all_queries().get(args.name)
    if query is None:
        raise SystemExit(f"there is no query {args.name}; see `playtrace list`")
    if args.out is None:
        return query(spark, args.data)
    if "out" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} stores nothing of its own; keep its result with --save"
        )
    return query(spark, args.data, out=args.out)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run is None:
        _print_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playtrace").setLevel(logging.INFO)
    result = args.run(
        get_or_create_session(f"playtrace {args.command}", args.hive), args
    )
    if args.save:
        result = store(result, f"{args.save}/result")
    result.printSchema()
    if args.show:
        result.show(args.show, truncate=60)


def _load_decoder(spark: SparkSession, args: argparse.Namespace) -> Decoder:
    return decoder_from_csv(spark, args.actions, args.codes)


def _read_consolidated(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(CONSOLIDATED_SCHEMA).parquet(args.consolidated)


def _build_tilt_rule(args: argparse.Namespace) -> TiltRule:
    return TiltRule(window=timedelta(seconds=args.tilt_seconds))


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.out,
        _load_decoder(spark, args),
        _build_tilt_rule(args),
        args.series_days,
    )


def _print_queries() -> None:
    for package in PACKAGES:
        print(f"\n{package}")
        for name, query in get_package_queries(package).items():
            print(f"  {name:30} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playtrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.").set_defaults(run=None)

    def add_command(
        name: str, handler: Command, /, **positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_text in positional_args.items():
            subparser.add_argument(arg_name, help=help_text)
        subparser.add_argument(
            "--show", type=int, default=10, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="store the result in FOLDER/result"
        )
        subparser.add_argument(
            "--hive", action="store_true", help="name tables in the Hive metastore"
        )
        return subparser

    archives_help = "folder of delivered archives"
    events_help = "Parquet folder of consolidated events"
    extract_cmd = add_command("extract", extract_command, archives=archives_help)
    land_cmd = add_command("land", land_command, logs="folder of .csv.gz logs")
    consolidate_cmd = add_command("consolidate", consolidate_command)
    features_cmd = add_command("features", features_command, consolidated=events_help)
    full_run_cmd = add_command("full-run", full_run_command, archives=archives_help)
    load_cmd = add_command("load", load_command)
    update_cmd = add_command(
        "update", update_command, name="tells deliveries apart, such as a date"
    )
    sql_cmd = add_command(
        "sql", sql_command, consolidated=events_help, question="a Spark SQL query"
    )
    watch_cmd = add_command("watch", watch_command)
    query_cmd = add_command(
        "query", query_command, name="see `list`", data="folder of input tables"
    )

    land_cmd.add_argument(
        "--incremental", action="store_true", help="land only new files"
    )
    sql_cmd.add_argument(
        "--features", help="folder of stored feature tables, to query them by name"
    )
    update_cmd.add_argument("--revisions", help="Parquet folder of label revisions")
    watch_cmd.add_argument("job", choices=["landing", "deduplication", *EVENT_STREAMS])
    watch_cmd.add_argument(
        "inbox", help="folder of arriving logs: .csv.gz for landing, else Parquet"
    )
    watch_cmd.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    for subparser in (consolidate_cmd, load_cmd, update_cmd):
        subparser.add_argument(
            "landed", nargs="+", help="Parquet folders of landed rows"
        )
    for subparser in (
        extract_cmd,
        land_cmd,
        consolidate_cmd,
        features_cmd,
        full_run_cmd,
        load_cmd,
        update_cmd,
        watch_cmd,
        query_cmd,
    ):
        subparser.add_argument(
            "--out",
            required=subparser is not query_cmd,
            help="folder for the job's outputs",
        )
    for subparser in (consolidate_cmd, full_run_cmd, load_cmd, update_cmd, watch_cmd):
        subparser.add_argument(
            "--actions",
            required=subparser is not watch_cmd,
            help="action dictionary (CSV)",
        )
        subparser.add_argument(
            "--codes", required=subparser is not watch_cmd, help="code dictionary (CSV)"
        )
    for subparser in (features_cmd, load_cmd, sql_cmd):
        subparser.add_argument(
            "--labels", required=True, help="a .csv file or a Parquet folder"
        )
    for subparser in (features_cmd, full_run_cmd, load_cmd, update_cmd):
        subparser.add_argument(
            "--tilt-seconds", type=float, default=TILT.window.total_seconds()
        )
        subparser.add_argument("--series-days", type=int, default=SERIES_DAYS)
    return parser
