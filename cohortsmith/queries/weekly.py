"""Queries that run the full job table and backfill a weekly cohort."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.analytics import coaching, movement
from cohortsmith.operators.aggregates import MEASURES, union_feeds
from cohortsmith.operators.overlap import cohort_similarity
from cohortsmith.plans.batch import JobBatch
from cohortsmith.plans.job_table import iter_job_pages
from cohortsmith.plans.report import SUCCESS, build_summary_df
from cohortsmith.plans.roll_forward import compare_with_next_run
from cohortsmith.plans.runner import JobPlan
from cohortsmith.plans.weekly import preview_weekly, run_weekly
from cohortsmith.queries.jobs import ALL_ELIGIBLE_EXPERTS
from cohortsmith.queries.standard import (
    RUN_DATE,
    SLOWEST_QUARTILE,
    resolve_output_folder,
)
from cohortsmith.scope import WEEK
from cohortsmith.sinks.outputs import OutputFolder, output_name
from cohortsmith.sinks.tables import write_table
from cohortsmith.sources.warehouse import Warehouse


class _SimulatedInterruption(Exception):
    """Raised to abort the first attempt when simulating a restart."""


def weekly_cohort_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the job table, publish one versioned output per job and return all cohort rows."""
    tables = Warehouse.from_folder(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return run_weekly(tables["job_specs"], tables, folder, run_date=RUN_DATE).cohorts


def run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each job's status and per-stage row counts. The written report adds failure reasons."""
    tables = Warehouse.from_folder(spark, data_dir)
    summary_df = build_summary_df(
        spark, preview_weekly(tables["job_specs"], tables).reports
    )
    path = f"{resolve_output_folder(spark, output_dir)}/run_summary"
    return write_table(summary_df.drop("output_name"), path).drop("reason")


def cohort_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the primary cohorts of all metric jobs to one table partitioned by job."""
    path = f"{resolve_output_folder(spark, output_dir)}/cohort_batch"
    return write_table(_build_metric_cohorts(spark, data_dir), path, ["job_no"])


def weekly_run_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: interrupt the run at its middle job, resume it and list the outputs."""
    tables = Warehouse.from_folder(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    specs_df = tables["job_specs"]
    run_kwargs = {"run_date": RUN_DATE, "run_id": f"drill-{RUN_DATE}"}
    job_numbers = [job.job_no for page, _ in iter_job_pages(specs_df) for job in page]

    def interrupt_middle_job(job_no: int, name: str) -> None:
        if job_no == job_numbers[len(job_numbers) // 2]:
            raise _SimulatedInterruption(name)

    with suppress(_SimulatedInterruption):
        run_weekly(
            specs_df, tables, folder, on_placed=interrupt_middle_job, **run_kwargs
        )
    reports = [
        r
        for r in run_weekly(specs_df, tables, folder, **run_kwargs).reports
        if r.status == SUCCESS
    ]
    row_counts_df = OutputFolder(spark, folder).row_counts(
        [report.output_name for report in reports]
    )
    summary_df = build_summary_df(spark, reports).join(row_counts_df, "output_name")
    return summary_df.select("job_no", "output_name", "row_count")


def rolling_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill seven weeks of each programme's slowest quartile, publishing one output per week."""
    tables = Warehouse.from_folder(spark, data_dir)
    return SLOWEST_QUARTILE.publish(tables, resolve_output_folder(spark, output_dir))


def write_cohort_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one cohort three times, in two formats, and read every version back."""
    cohort_df = (
        JobPlan(ALL_ELIGIBLE_EXPERTS, Warehouse.from_folder(spark, data_dir))
        .compute()
        .cohort
    )
    folder = OutputFolder(spark, resolve_output_folder(spark, output_dir))
    name = output_name(
        " Pace / everyone (é)", ALL_ELIGIBLE_EXPERTS.labels.cohort_id, RUN_DATE
    )
    versions = [
        folder.publish(cohort_df, name, file_format)
        for file_format in ("parquet", "csv", "parquet")
    ]
    columns = ("expert_id", "metric", "site", *MEASURES, "percentile")
    return union_feeds(
        folder.read(version).select(F.lit(version).alias("output_name"), *columns)
        for version in versions
    )


def coaching_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table assigning each selected expert one coaching topic, prioritised by job order."""
    tables = Warehouse.from_folder(spark, data_dir)
    assignments_df = movement.coaching_assignment(
        preview_weekly(tables["job_specs"], tables).cohorts
    )
    return write_table(
        assignments_df,
        f"{resolve_output_folder(spark, output_dir)}/coaching_assignment",
    )


def coaching_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how soon each expert was coached on their assigned topic within two weeks."""
    tables = Warehouse.from_folder(spark, data_dir)
    specs_df = tables["job_specs"]
    assignments_df = movement.coaching_assignment(
        preview_weekly(specs_df, tables).cohorts
    )
    dated_assignments_df = assignments_df.join(
        specs_df.select("job_no", "date_end"), "job_no"
    )
    return coaching.coaching_outcomes(dated_assignments_df, tables["coaching_sessions"])


def batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cohort similarity between metric jobs to detect redundant jobs."""
    similarity_df = cohort_similarity(
        _build_metric_cohorts(spark, data_dir), "expert_id", "job_no"
    )
    return similarity_df.withColumnsRenamed({"cohort_a": "job_a", "cohort_b": "job_b"})


def selection_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stage included or excluded each expert for each job's cohort."""
    tables = Warehouse.from_folder(spark, data_dir)
    return union_feeds(
        JobBatch(jobs, tables).trace()
        for jobs, _ in iter_job_pages(tables["job_specs"])
    )


def job_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the job table forward one week and compare each job's cohort ID and membership."""
    tables = Warehouse.from_folder(spark, data_dir)
    pages = iter_job_pages(tables["job_specs"])
    return union_feeds(
        compare_with_next_run(jobs, tables, RUN_DATE + WEEK) for jobs, _ in pages
    )


def _build_metric_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Warehouse.from_folder(spark, data_dir)
    batches = (
        JobBatch(
            [job.primary_only() for job in jobs if job.primary.kind == "metric"], tables
        )
        for jobs, _ in iter_job_pages(tables["job_specs"])
    )
    return union_feeds(batch.primary_cohorts() for batch in batches)
