"""The command line: run the weekly job table or a job file, or compare published cohorts."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from cohortsmith.errors import CohortError
from cohortsmith.operators.overlap import Overlap
from cohortsmith.plans.job_file import JobFile, run_job_file
from cohortsmith.plans.job_table import JOBS_PER_PLAN
from cohortsmith.plans.report import FAILED, JobReport
from cohortsmith.plans.weekly import run_weekly
from cohortsmith.session import build_session
from cohortsmith.sinks.exports import write_overlap
from cohortsmith.sinks.scratch import release_scratch
from cohortsmith.sources.cohort_files import read_cohort
from cohortsmith.sources.warehouse import Warehouse

EXIT_OK, EXIT_JOB_FAILED, EXIT_REFUSED = 0, 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortsmith").setLevel(logging.INFO)
    spark = build_session(settings=dict(arguments.conf))
    try:
        return execute(spark, arguments)
    finally:
        release_scratch(spark)
        spark.stop()


def execute(spark: SparkSession, arguments: argparse.Namespace) -> int:
    try:
        return arguments.command(spark, arguments)
    except CohortError as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_REFUSED


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cohortsmith", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    weekly = subparsers.add_parser("weekly", help="run the table job_specs as one plan")
    _add_run_options(weekly)
    weekly.add_argument("--output", required=True, help="folder of published cohorts")
    weekly.add_argument(
        "--jobs-per-plan",
        type=int,
        default=JOBS_PER_PLAN,
        help="publish in waves of so many jobs",
    )
    weekly.set_defaults(command=_weekly_command)

    run = subparsers.add_parser("run", help="run the jobs of a YAML file")
    run.add_argument("job_file")
    _add_run_options(run)
    run.add_argument(
        "--output", help="folder of published cohorts, if not the file's own"
    )
    run.set_defaults(command=_run_command)

    overlap = subparsers.add_parser("overlap", help="report how cohort files overlap")
    overlap.add_argument(
        "cohorts", type=_parse_key_value, nargs="+", metavar="NAME=PATH"
    )
    overlap.add_argument(
        "--prefix", required=True, help="start of the three reports' paths"
    )
    overlap.add_argument("--id-column", default="expert_id")
    overlap.set_defaults(command=_overlap_command)
    return parser.parse_args(argv)


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="folder with one <table>.parquet per table"
    )
    source_group.add_argument(
        "--database", help="catalog database that holds the tables"
    )
    parser.add_argument("-j", "--job", help="run only the jobs of this name")
    parser.add_argument(
        "--dry-run", action="store_true", help="validate the jobs and stop"
    )
    parser.add_argument(
        "--run-date", type=date.fromisoformat, help="yyyy-MM-dd; today if absent"
    )
    parser.add_argument(
        "--weeks-later",
        type=int,
        default=0,
        help="roll jobs this many weeks old to the run date",
    )
    parser.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )
    parser.add_argument(
        "--format", default="parquet", help="parquet (the default) or csv"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _weekly_command(spark: SparkSession, arguments: argparse.Namespace) -> int:
    tables = _load_warehouse(spark, arguments)
    result = run_weekly(
        tables["job_specs"],
        tables,
        arguments.output,
        only=arguments.job,
        dry_run=arguments.dry_run,
        run_date=arguments.run_date,
        weeks_later=arguments.weeks_later,
        run_id=arguments.run_id,
        jobs_per_plan=arguments.jobs_per_plan,
        format=arguments.format,
    )
    return _print_reports(result.reports)


def _run_command(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job_file = JobFile.load(spark, arguments.job_file)
    reports = run_job_file(
        replace(job_file, output_dir=arguments.output or job_file.output_dir),
        _load_warehouse(spark, arguments),
        only=arguments.job,
        dry_run=arguments.dry_run,
        run_date=arguments.run_date,
        weeks_later=arguments.weeks_later,
        run_id=arguments.run_id,
        format=arguments.format,
    )
    return _print_reports(reports)


def _overlap_command(spark: SparkSession, arguments: argparse.Namespace) -> int:
    cohorts = {name: read_cohort(spark, path) for name, path in arguments.cohorts}
    overlap = Overlap.of(cohorts, arguments.id_column)
    write_overlap(overlap, arguments.prefix)
    overlap.pairwise_matrix.show(len(cohorts), truncate=False)
    return EXIT_OK


def _load_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    if arguments.database:
        return Warehouse.from_database(spark, arguments.database)
    return Warehouse.from_folder(spark, arguments.tables)


def _print_reports(reports: Sequence[JobReport]) -> int:
    for report in reports:
        rows = (
            report.counts and f"{report.counts.rows_out} rows in {report.output_name}"
        )
        print(
            report.job_no,
            report.job_name,
            report.status,
            rows or report.reason or "",
            sep="\t",
        )
    return (
        EXIT_JOB_FAILED
        if any(report.status == FAILED for report in reports)
        else EXIT_OK
    )
