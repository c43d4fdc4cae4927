"""Command-line interface for running pipeline stages and individual jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from taxiway import labels
from taxiway.functions.flights import Mode
from taxiway.jobs import JOBS
from taxiway.plans.archive import RETENTION_DAYS, archive_old_snapshots
from taxiway.plans.ingest import INGEST_FUNCTIONS, IngestRun
from taxiway.plans.lake_catalog import LAKE_DATABASE, TypedLake
from taxiway.plans.lake_flow import FLOW_DATABASE, run_lake_flow
from taxiway.plans.report_suite import REPORT_TABLES, build_reports, save_reports
from taxiway.plans.restatements import compare_runs
from taxiway.plans.uploads import convert_uploads
from taxiway.plans.views import create_views
from taxiway.plans.warehouse import Warehouse, flatten_to_csv
from taxiway.quality.integrity import DECLARED_RELATIONSHIPS, count_orphans, count_rows
from taxiway.reports.resources import WINDOW_DAYS
from taxiway.schemas import (
    COLLECTIONS,
    FLIGHT_SYSTEM,
    PASSENGER_SYSTEM,
    TABLES,
    get_system_tables,
)
from taxiway.session import build_session
from taxiway.sources.delivered_files import read_delivered_lines
from taxiway.sources.folders import write_new
from taxiway.sources.lake import LakeTable
from taxiway.sources.scratch import clear_scratch
from taxiway.sources.systems import extract_system, load_system
from taxiway.synthetic.airport import generate_airport, write_dataset, write_seed_files
from taxiway.synthetic.draws import Season

MAX_DISPLAY_ROWS = 100

_CONVERTERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
}


def seed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Generate synthetic airport data and write it as seed files and as a dataset."""
    tables = generate_airport(spark, Season(args.seed), args.scale)
    counts = write_seed_files(spark, tables, f"{args.output}/files")
    lines = read_delivered_lines(spark, f"{args.output}/files", args.date)
    write_dataset(tables, lines, args.date, f"{args.output}/dataset")
    return counts


def populate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bulk-load a source system's tables or collections into its database."""
    tables = extract_system(spark, args.system, args.source)
    load_system(spark, tables, args.target, args.properties, replace=args.replace)
    return count_rows(tables)


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest a full snapshot of a source system into the lake."""
    run = IngestRun(args.date, args.destination, args.dry_run, args.local_folder)
    tables = extract_system(spark, args.system, args.source, args.properties)
    return INGEST_FUNCTIONS[args.system](spark, tables, run)


def catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register the latest raw snapshots as typed tables and create the views."""
    lake = TypedLake(spark, args.lake, args.database)
    table_names = lake.publish_raw(args.date)
    create_views(lake.catalog)
    return lake.catalog.smoke_test(table_names)


def convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a lake of uploaded CSV files, one per table and date, to typed tables."""
    return convert_uploads(spark, args.lake, args.destination)


def flow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest all three systems, publish the run date's snapshots, and save the five reports."""
    sources = dict.fromkeys(INGEST_FUNCTIONS, args.source) | _parse_key_values(
        args.system
    )
    return run_lake_flow(
        spark,
        sources,
        args.destination,
        args.date,
        args.database,
        compressed=not args.plain_csv,
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Move a table's old raw snapshots to the lake's compressed archive."""
    table = LakeTable(spark, args.lake, TABLES[args.table].system, args.table)
    return archive_old_snapshots(table, args.date, args.keep_days)


def flatten(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Flatten JSON Lines files into five CSV tables."""
    return flatten_to_csv(
        read_delivered_lines(spark, args.inbox, args.date), args.output
    )


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV and JSON Lines files into the nineteen typed warehouse tables."""
    default_tables = [
        *COLLECTIONS.values(),
        *get_system_tables(PASSENGER_SYSTEM),
        *get_system_tables(FLIGHT_SYSTEM),
    ]
    selected_tables = [TABLES[name] for name in args.table] or default_tables
    warehouse = Warehouse(spark, args.warehouse)
    return warehouse.load_inbox(
        args.inbox, selected_tables, args.date, strict=args.strict
    )


def orphans(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count orphaned child rows for every declared relationship."""
    return count_orphans(
        _read_stored_tables(spark, args, TABLES), DECLARED_RELATIONSHIPS
    )


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the five business reports and save them."""
    reports = build_reports(
        _read_stored_tables(spark, args, REPORT_TABLES),
        days=args.days,
        flight_type=args.flight_type,
        as_of=args.as_of,
        mode=args.mode,
    )
    return save_reports(spark, reports, args.output)


def compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the metrics that differ between two saved report runs."""
    return compare_runs(spark, args.baseline, args.fresh)


def _read_stored_tables(
    spark: SparkSession, args: argparse.Namespace, names: Sequence[str]
) -> dict[str, DataFrame]:
    store = (
        Warehouse(spark, args.warehouse)
        if args.warehouse
        else TypedLake(spark, args.lake)
    )
    return {name: store.read(name) for name in names}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``args.command``."""
    parser = argparse.ArgumentParser(prog="taxiway", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, what spark-submit was given"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--save", metavar="DIR", help="write the result to a new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        handler: Callable, *required: str, with_date: bool = False
    ) -> argparse.ArgumentParser:
        subparser = _add_subcommand(subparsers, handler)
        subparser.set_defaults(command=handler)
        for name in required:
            subparser.add_argument(f"--{name}", required=True)
        if with_date:
            today = datetime.now(UTC).date()
            subparser.add_argument(
                "--date", type=date.fromisoformat, default=today, help="run date"
            )
        return subparser

    seed_parser = add_command(seed, "output", with_date=True)
    seed_parser.add_argument(
        "--scale", type=float, default=1.0, help="1 gives 25,000 flights"
    )
    seed_parser.add_argument("--seed", type=int, default=Season.seed)

    populate_parser = add_command(populate, "source", "target")
    populate_parser.add_argument(
        "--replace", action="store_true", help="drop what the target holds"
    )
    ingest_parser = add_command(ingest, "source", with_date=True)
    ingest_parser.add_argument("--destination", help="root of the lake")
    ingest_parser.add_argument(
        "--dry-run", action="store_true", help="write to a local folder only"
    )
    ingest_parser.add_argument("--local-folder", default=IngestRun.local_folder)
    for subparser in (populate_parser, ingest_parser):
        subparser.add_argument("system", choices=INGEST_FUNCTIONS)
        subparser.add_argument(
            "--properties",
            type=_properties,
            metavar="FILE",
            help="JDBC key=value lines",
        )

    add_command(catalog, "lake", with_date=True).add_argument(
        "--database", default=LAKE_DATABASE
    )
    add_command(convert, "lake", "destination")
    flow_parser = add_command(flow, "source", "destination", with_date=True)
    flow_parser.add_argument("--database", default=FLOW_DATABASE)
    flow_parser.add_argument(
        "--plain-csv", action="store_true", help="do not gzip the raw files"
    )
    flow_parser.add_argument(
        "--system",
        action="append",
        default=[],
        metavar="NAME=SOURCE",
        help="one found elsewhere",
    )
    archive_parser = add_command(archive, "lake", with_date=True)
    archive_parser.add_argument("table", choices=TABLES)
    archive_parser.add_argument("--keep-days", type=int, default=RETENTION_DAYS)
    add_command(compare, "baseline", "fresh")
    add_command(flatten, "inbox", "output", with_date=True)
    load_parser = add_command(load, "inbox", "warehouse", with_date=True)
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on any line left out"
    )
    load_parser.add_argument(
        "--table",
        action="append",
        default=[],
        choices=TABLES,
        help="load only this, from CSV",
    )

    report_parser = add_command(report, "output")
    report_parser.add_argument("--days", type=int, default=WINDOW_DAYS)
    report_parser.add_argument("--flight-type", default=labels.INTERNATIONAL)
    report_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="by default, now"
    )
    report_parser.add_argument(
        "--mode", type=Mode, choices=list(Mode), default=Mode.EXACT
    )
    for subparser in (report_parser, add_command(orphans)):
        store_group = subparser.add_mutually_exclusive_group(required=True)
        store_group.add_argument("--warehouse")
        store_group.add_argument("--lake")

    run_parser = subparsers.add_parser("run", help="Run one job on a dataset.")
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS.values():
        _add_job_arguments(_add_subcommand(job_subparsers, job), job)
    return parser


def _add_subcommand(
    subparsers: argparse.Action, handler: Callable
) -> argparse.ArgumentParser:
    doc = inspect.getdoc(handler)
    return subparsers.add_parser(
        handler.__name__, help=doc.splitlines()[0], description=doc
    )


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a command-line option for each job parameter after ``(spark, data_dir)``."""
    params = list(inspect.signature(job).parameters.values())[2:]
    parser.add_argument("--data", required=True, help="the dataset's folder")
    for param in params:
        flag = "--" + param.name.replace("_", "-")
        if param.name == "work_dir":
            parser.add_argument(
                flag, required=True, help="where the job keeps what it stores"
            )
        elif param.annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            converter = _CONVERTERS.get(param.annotation, str)
            parser.add_argument(
                flag, type=converter, default=param.default, help="(%(default)s)"
            )

    def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        return job(spark, args.data, **{p.name: getattr(args, p.name) for p in params})

    parser.set_defaults(command=run_job)


def _properties(path: str) -> dict[str, str]:
    """Read connection properties from a file, which keeps passwords out of the process list."""
    return _parse_key_values(Path(path).read_text(encoding="utf-8").splitlines())


def _parse_key_values(lines: Sequence[str]) -> dict[str, str]:
    return dict(
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and show or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("taxiway").setLevel(logging.INFO)
    spark = build_session(args.master, _parse_key_values(args.conf))
    try:
        result = args.command(spark, args)
        if args.save:
            write_new(result, args.save)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
    finally:
        clear_scratch(spark)
