"""The weekly run: validate the job table, compute every cohort and publish one output per job."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.operators.aggregates import MEASURES, union_feeds
from cohortsmith.operators.selection import cohort_order
from cohortsmith.plans.batch import COHORT_COLUMNS, JobBatch
from cohortsmith.plans.job_table import JOBS_PER_PLAN, iter_job_pages
from cohortsmith.plans.publishing import OnPublished, Publisher, StagedJob
from cohortsmith.plans.report import VALIDATED, JobReport
from cohortsmith.plans.roll_forward import roll_table_job
from cohortsmith.sinks.outputs import OutputFolder, check_format
from cohortsmith.sources.warehouse import Warehouse


@dataclass(frozen=True)
class WeeklyResult:
    """Per-job reports and the cohort rows of successful jobs. `cohorts` is None for a dry run."""

    reports: list[JobReport]
    cohorts: DataFrame | None


def preview_weekly(
    job_specs: DataFrame, tables: Warehouse, only: str | None = None
) -> WeeklyResult:
    """Compute every job's cohort and row counts without publishing anything."""
    reports, cohort_dfs = [], []
    for jobs, validation_failures in iter_job_pages(job_specs, only):
        batch = JobBatch(jobs, tables, tolerant=True)
        names = {job.job_no: job.name for job in jobs}
        reports += [
            JobReport.success(n, names[n], counts) for n, counts in batch.counts.items()
        ]
        reports += [*validation_failures, *_failure_reports(batch)]
        cohort_dfs.append(batch.cohorts)
    return _build_result(reports, cohort_dfs)


def run_weekly(
    job_specs: DataFrame,
    tables: Warehouse,
    output_dir: str,
    *,
    only: str | None = None,
    dry_run: bool = False,
    run_date: date | None = None,
    weeks_later: int = 0,
    run_id: str | None = None,
    jobs_per_plan: int = JOBS_PER_PLAN,
    format: str = "parquet",
    on_placed: OnPublished | None = None,
) -> WeeklyResult:
    """Run all jobs in the job table, or those named `only`. A dry run stops after validation.

    Each job publishes a new version of `<job>_cohort_<id>_<run date>`, most extreme member first.
    A failed job is reported and does not stop the others. `weeks_later` rolls an earlier week's
    job table forward: its jobs use the window for `run_date` and their cohort ids are incremented.

    Pass the `run_id` of an interrupted run to resume it. Only unfinished jobs are computed, and
    their output names match those of an uninterrupted run. Jobs run in batches of
    `jobs_per_plan`, so the table can be any size. Smaller batches need more scans but lose less
    work on interruption.

    `on_placed(job_no, name)` is called after an output reaches its final path and before it is
    marked complete. Use it to set permissions or validate the output.
    """
    check_format(format)
    run_date = run_date or date.today()
    pages = iter_job_pages(job_specs, only, jobs_per_plan)
    reports = []
    cohort_dfs = []
    if dry_run:
        for jobs, validation_failures in pages:
            reports += [
                *validation_failures,
                *(JobReport(job.job_no, job.name, VALIDATED) for job in jobs),
            ]
        return _build_result(reports, [])

    folder = OutputFolder(tables.spark, output_dir)
    publisher = Publisher(folder, run_date, run_id, on_placed)
    for jobs, validation_failures in pages:
        finished = [job for job in jobs if job.job_no in publisher.receipts]
        pending = [job for job in jobs if job.job_no not in publisher.receipts]
        if weeks_later:
            pending = [roll_table_job(job, run_date, weeks_later) for job in pending]
        batch = JobBatch(pending, tables, tolerant=True)
        reports += [publisher.earlier_report(job.job_no, job.name) for job in finished]
        reports += [
            *validation_failures,
            *_failure_reports(batch),
            *publisher.publish(_stage_batch(batch, folder, format)),
        ]
        cohort_dfs += [
            batch.cohorts,
            *_read_published_cohorts(
                folder, (publisher.receipts[j.job_no] for j in finished)
            ),
        ]
    result = _build_result(reports, cohort_dfs)
    publisher.record(result.reports)
    return result


def _failure_reports(batch: JobBatch) -> list[JobReport]:
    failed = [job for job in batch.jobs if job.job_no in batch.failures]
    return [
        JobReport.failure(job.job_no, job.name, batch.failures[job.job_no])
        for job in failed
    ]


def _stage_batch(batch: JobBatch, folder: OutputFolder, format: str) -> list[StagedJob]:
    sort_order = cohort_order(F.col("sort_value"), ["expert_id", "site", *MEASURES])
    counts = batch.counts
    staged = folder.stage_each(
        batch.cohorts, F.col("job_no"), counts, sort_order, COHORT_COLUMNS, format
    )
    jobs = {job.job_no: job for job in batch.jobs if job.job_no in counts}
    return [
        StagedJob(
            job_no, job.name, job.labels.cohort_id, staged[job_no], counts[job_no]
        )
        for job_no, job in jobs.items()
    ]


def _read_published_cohorts(
    folder: OutputFolder, receipts: Iterable[Mapping[str, Any]]
) -> list[DataFrame]:
    """Read published outputs, grouped by format and schema since these can vary across attempts."""
    output_groups = defaultdict(list)
    for receipt in receipts:
        output_groups[receipt["format"], str(receipt["schema"])].append(receipt["name"])
    return [folder.read(*names) for names in output_groups.values()]


def _build_result(
    reports: Sequence[JobReport], cohort_dfs: Sequence[DataFrame]
) -> WeeklyResult:
    union_df = (
        union_feeds(df.select(*COHORT_COLUMNS) for df in cohort_dfs)
        if cohort_dfs
        else None
    )
    return WeeklyResult(sorted(reports, key=lambda report: report.job_no), union_df)
