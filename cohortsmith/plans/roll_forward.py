"""Roll jobs forward to a later week by updating date windows and incrementing cohort ids."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.plans.batch import JobBatch
from cohortsmith.plans.job import Job, Source
from cohortsmith.plans.job_table import Measurement, TableJob
from cohortsmith.plans.kinds import SourceKinds
from cohortsmith.plans.rolling import build_weeks
from cohortsmith.plans.runner import JobResult, run_job, validate_job
from cohortsmith.scope import DateWindow
from cohortsmith.sinks.outputs import check_format
from cohortsmith.sources.parameters import create_parameter_frame
from cohortsmith.sources.warehouse import Warehouse


def roll_job(job: Job, run_date: date | str, weeks_later: int = 1) -> Job:
    """Roll `job` forward to the window for `run_date`, including comparisons and enrichments."""
    window = DateWindow.for_run(run_date)
    dates = {"date_start": window.start, "date_end": window.end}

    def with_window(source: Source) -> Source:
        return replace(source, inputs={**source.inputs, **dates})

    return replace(
        job,
        source=with_window(job.source),
        labels=job.labels.weeks_later(weeks_later),
        comparisons=[
            replace(step, source=with_window(step.source)) for step in job.comparisons
        ],
        enrichments=[
            replace(step, source=with_window(step.source)) for step in job.enrichments
        ],
    )


def roll_table_job(
    job: TableJob, run_date: date | str, weeks_later: int = 1
) -> TableJob:
    """Roll a `TableJob` forward in the same way as `roll_job`."""
    window = DateWindow.for_run(run_date)

    def with_window(source: Measurement | None) -> Measurement | None:
        return source and replace(source, scope=replace(source.scope, window=window))

    return replace(
        job,
        primary=with_window(job.primary),
        labels=job.labels.weeks_later(weeks_later),
        comparison=with_window(job.comparison),
        exemplar=with_window(job.exemplar),
    )


def backfill_job(
    job: Job,
    run_dates: Iterable[date | str],
    warehouse: Warehouse,
    output_dir: str,
    format: str = "parquet",
    kinds: SourceKinds | None = None,
) -> list[JobResult]:
    """Run and publish a job for each of `run_dates`, scanning its built-in sources only once.

    The earliest run uses the job's cohort id, and each subsequent run increments it.
    """
    check_format(format)
    weeks = build_weeks(run_dates)
    runs = {
        week.run_date: roll_job(job, week.run_date, n) for n, week in enumerate(weeks)
    }
    validate_job(runs[weeks[0].run_date], warehouse, kinds)
    shared_kinds = (kinds or SourceKinds()).sharing_scans(runs.values(), warehouse)
    return [
        run_job(run, warehouse, output_dir, run_date, format, shared_kinds)
        for run_date, run in runs.items()
    ]


def compare_with_next_run(
    jobs: Sequence[TableJob], warehouse: Warehouse, next_run: date
) -> DataFrame:
    """Return each job's current and next cohort ids and its entered/stayed/departed expert counts.

    Both weeks run as one batch, where the job at index `n` is numbered `2n` for the current week
    and `2n + 1` for the next.
    """
    pairs = [(job, roll_table_job(job, next_run)) for job in jobs]
    all_jobs = [job for pair in pairs for job in pair]
    batch = JobBatch(
        [replace(job, job_no=index) for index, job in enumerate(all_jobs)], warehouse
    )
    is_next_run = F.col("job_no") % 2 == 1
    in_current = F.col("now")
    in_next = F.col("then")
    changes_df = (
        batch.cohorts.filter(F.col("expert_id").isNotNull())
        .groupBy("expert_id", F.floor(F.col("job_no") / 2).alias("position"))
        .agg(F.bool_or(~is_next_run).alias("now"), F.bool_or(is_next_run).alias("then"))
        .groupBy("position")
        .agg(
            F.count_if(in_next & ~in_current).alias("entered"),
            F.count_if(in_next & in_current).alias("stayed"),
            F.count_if(~in_next & in_current).alias("departed"),
        )
    )
    jobs_df = create_parameter_frame(
        warehouse.spark,
        [
            (
                position,
                job.job_no,
                job.name,
                job.labels.cohort_id,
                next_job.labels.cohort_id,
            )
            for position, (job, next_job) in enumerate(pairs)
        ],
        "position bigint, job_no bigint, job_name string, cohort string, next_cohort string",
    )
    return jobs_df.join(changes_df, "position", "left").drop("position").fillna(0)
