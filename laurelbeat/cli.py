"""Command-line interface. Run with ``python -m laurelbeat COMMAND`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from laurelbeat.plans.etl.batch import BatchLoad
from laurelbeat.plans.etl.ingest import ingest_tracks
from laurelbeat.plans.etl.layouts import read_csv_with_inferred_schema
from laurelbeat.plans.profiling.publishing import publish_profile
from laurelbeat.plans.reports.dashboard import refresh_dashboard
from laurelbeat.plans.reports.sql_reports import run_sql, standard_statements
from laurelbeat.plans.warehouse.database import copy_to_database, read_from_database
from laurelbeat.session import build_session
from laurelbeat.sources.jdbc import Database
from laurelbeat.sources.staging import Staging
from laurelbeat.sources.warehouse import Star, Warehouse
from laurelbeat.streaming.jobs import ingest_track_files

JOB_PACKAGES = (
    "laurelbeat.plans.etl",
    "laurelbeat.plans.warehouse",
    "laurelbeat.plans.reports",
    "laurelbeat.plans.profiling",
    "laurelbeat.plans.catalogue",
    "laurelbeat.plans.artists",
    "laurelbeat.plans.models",
    "laurelbeat.streaming",
)
MAX_DISPLAY_ROWS = 100

_STATEMENT_END = re.compile(r";\s*$", re.MULTILINE)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that run on a data directory: the public functions of each package's ``queries`` module."""
    modules = [import_module(f"{package}.queries") for package in JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _parser().parse_args(argv)
    if options.command is None:
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in discover_jobs().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run or resume the batch job that loads CSV files into the warehouse."""
    BatchLoad(spark, options.out, export=not options.no_export).run_from_files(
        options.tracks,
        options.awards,
        options.stop_after,
        by_header=not options.declared_layout,
        award_database=(
            _open_database(spark, options.source_db, options)
            if options.source_db
            else None
        ),
        skip_refused_files=options.skip_refused_files,
    )


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Profile the source CSV files, publish the profile tables and show the findings."""
    staging = Staging.at(spark, None)
    tracks_raw = ingest_tracks(options.tracks, staging, by_header=True)
    awards_raw = staging.write(
        "awards_raw", read_csv_with_inferred_schema(spark, options.awards)
    )
    publish_profile(tracks_raw, awards_raw, options.out).show(vertical=True)


def _share(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register a loaded warehouse in the Spark catalog or copy it to a JDBC database."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.catalog:
        warehouse.register(options.catalog)
    else:
        staging = Staging(spark, f"{options.warehouse}/database_copy")
        copy_to_database(
            warehouse.star(), _open_database(spark, options.database, options), staging
        )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the metrics for all dashboard panels."""
    refresh_dashboard(_read_star_schema(spark, options), options.out)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL on the warehouse and show or save the results. A semicolon at the end of a line ends a statement."""
    statements = {
        f"{path}, statement {number}": statement
        for path in options.files
        for number, statement in enumerate(
            _STATEMENT_END.split(path.read_text(encoding="utf-8")), 1
        )
        if statement
    }
    results = run_sql(
        _read_star_schema(spark, options),
        statements if options.files else standard_statements(),
    )
    for number, (name, result) in enumerate(results.items(), 1):
        if options.out and result.columns:
            Staging(spark, options.out).replace(
                f"statement_{number}" if options.files else name, result
            )
            continue
        print(name)
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream new track files into a staging table."""
    ingest_track_files(spark, options.tracks, options.out, options.interval).result()


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job on a data directory."""
    job = discover_jobs()[options.job]
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, options.data, out_dir=options.out)
    elif options.out:
        result = Staging(spark, options.out).replace(
            options.job, job(spark, options.data)
        )
    else:
        result = job(spark, options.data)
    result.show(MAX_DISPLAY_ROWS, truncate=40)


def _open_database(
    spark: SparkSession, url: str, options: argparse.Namespace
) -> Database:
    properties = (
        json.loads(options.jdbc_properties.read_text(encoding="utf-8"))
        if options.jdbc_properties
        else {}
    )
    return Database(spark, url, properties)


def _read_star_schema(spark: SparkSession, options: argparse.Namespace) -> Star:
    if options.warehouse.startswith("jdbc:"):
        return read_from_database(_open_database(spark, options.warehouse, options))
    return Warehouse(spark, options.warehouse).star()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=__package__, description=import_module(__package__).__doc__
    )
    parser.add_argument(
        "--jdbc-properties",
        type=Path,
        metavar="FILE",
        help="JSON with a database's user and the like",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    load = add_command("load", _load)
    profile = add_command("profile", _profile)
    for ingest_parser in (load, profile):
        ingest_parser.add_argument(
            "--tracks", required=True, help="track CSV file, or folder of them"
        )
        ingest_parser.add_argument(
            "--awards", required=True, help="award CSV file, or folder of them"
        )
    load.add_argument(
        "--out",
        required=True,
        help="folder that receives staging, merged_csv and warehouse",
    )
    load.add_argument(
        "--source-db",
        metavar="URL",
        help="JDBC database through which the award list passes",
    )
    load.add_argument(
        "--declared-layout",
        action="store_true",
        help="read fields by position, whatever headers say",
    )
    load.add_argument(
        "--skip-refused-files",
        action="store_true",
        help="go on without files that lack a needed field",
    )
    load.add_argument(
        "--no-export", action="store_true", help="leave out the merged CSV files"
    )
    load.add_argument(
        "--stop-after", metavar="STAGE", help="end early after this stage"
    )
    profile.add_argument(
        "--out", required=True, help="folder that receives the profile tables"
    )

    share = add_command("share", _share)
    share.add_argument("--warehouse", required=True, help="warehouse folder of a load")
    target = share.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--database", metavar="URL", help="JDBC database whose five tables are replaced"
    )
    target.add_argument(
        "--catalog",
        metavar="NAME",
        help="database of Spark's catalog in which to declare the tables",
    )

    dashboard = add_command("dashboard", _dashboard)
    sql = add_command("sql", _sql)
    for report_parser in (dashboard, sql):
        report_parser.add_argument(
            "--warehouse",
            required=True,
            help="warehouse folder of a load, or a JDBC URL",
        )
    dashboard.add_argument(
        "--out", required=True, help="folder that receives the panels"
    )
    sql.add_argument(
        "--out",
        help=f"folder that receives each whole result (default: show {MAX_DISPLAY_ROWS} rows)",
    )
    sql.add_argument(
        "files", nargs="*", type=Path, help="SQL files (default: the standard reports)"
    )

    watch = add_command("watch", _watch)
    watch.add_argument(
        "--tracks", required=True, help="folder in which track CSV files arrive"
    )
    watch.add_argument(
        "--out",
        required=True,
        help="folder that receives the table and the stream's progress",
    )
    watch.add_argument(
        "--interval",
        help="keep looking, for example every '1 minute' (default: catch up and end)",
    )

    run = add_command("run", _run)
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="one of the names that 'jobs' lists",
    )
    run.add_argument("--data", required=True, help="folder of Parquet input tables")
    run.add_argument(
        "--out", help="folder in which to keep the job's output (default: only show it)"
    )

    commands.add_parser("jobs", help="List the jobs that 'run' accepts.").set_defaults(
        command=None
    )
    return parser
