"""Batch the free-form jobs that can be expressed as table jobs into a single query plan.

Each job produces the same columns and row order as it would if run individually. Jobs with the
same column layout are sorted and written together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import functions as F

from cohortsmith.operators.aggregates import MEASURES
from cohortsmith.operators.comparison import FLAG, LINK, PRIMARY, prefixed
from cohortsmith.operators.selection import Selection, cohort_order
from cohortsmith.plans.batch import DIMENSIONS, JobBatch
from cohortsmith.plans.job import Comparison, Enrichment, Job, Source
from cohortsmith.plans.job_table import Measurement, TableJob
from cohortsmith.plans.kinds import (
    EXEMPLAR_KINDS,
    METRIC_KINDS,
    BuiltInSource,
    SourceKinds,
    min_seconds,
)
from cohortsmith.plans.publishing import StagedJob
from cohortsmith.plans.runner import JobPlan
from cohortsmith.sinks.outputs import OutputFolder
from cohortsmith.sources.warehouse import Warehouse

_KEY = "expert_id"

# Pairs of (output column name, source column in `JobBatch.details`).
Layout = tuple[tuple[str, str], ...]


def stage_batchable_jobs(
    plans: Mapping[int, JobPlan],
    tables: Warehouse,
    kinds: SourceKinds,
    folder: OutputFolder,
    format: str,
) -> dict[int, StagedJob | Exception]:
    """Stage the batchable jobs and return each one's staged cohort or error, keyed by job number."""
    jobs, job_nos_by_layout = {}, defaultdict(list)
    for job_no, plan in plans.items():
        if (job := as_table_job(job_no, plan.job, kinds)) and (
            layout := _resolve_layout(plan)
        ):
            jobs[job_no] = job
            job_nos_by_layout[layout].append(job_no)
    if not jobs:
        return {}
    batch = JobBatch(list(jobs.values()), tables, tolerant=True)
    outcomes: dict[int, StagedJob | Exception] = dict(batch.failures)
    for layout, job_nos in job_nos_by_layout.items():
        successful_job_nos = [
            job_no for job_no in job_nos if job_no not in batch.failures
        ]
        staged = folder.stage_each(
            batch.details.filter(F.col("job_no").isin(successful_job_nos)).withColumn(
                FLAG, F.lit(True)
            ),
            F.col("job_no"),
            successful_job_nos,
            cohort_order(
                F.col("sort_value"), [_KEY, *(source for _, source in layout)]
            ),
            [F.col(source).alias(name) for name, source in layout],
            format,
        )
        for job in map(jobs.get, successful_job_nos):
            output = staged[job.job_no]
            counts = batch.counts[job.job_no]
            outcomes[job.job_no] = StagedJob(
                job.job_no, job.name, job.labels.cohort_id, output, counts
            )
    return outcomes


def as_table_job(job_no: int, job: Job, kinds: SourceKinds) -> TableJob | None:
    """Convert a valid `job` to a table job that selects the same rows, or None if unsupported."""

    def to_measurement(
        source: Source, supported_kinds: Mapping[str, BuiltInSource]
    ) -> Measurement | None:
        for name, kind in supported_kinds.items():
            if kind is kinds.built_in(source):
                return Measurement(name, kind.scope(source.parameters(job.inputs)))
        return None

    primary = to_measurement(job.source, METRIC_KINDS)
    comparisons = [
        to_measurement(step.source, METRIC_KINDS) for step in job.comparisons
    ]
    exemplars = [
        to_measurement(step.source, EXEMPLAR_KINDS) for step in job.enrichments
    ]
    if not (_fits_job_table(job) and all([primary, *comparisons, *exemplars])):
        return None
    kwargs = {}
    for step, source in zip(job.comparisons, comparisons):
        kwargs |= {"comparison": source, "comparison_selection": step.selection}
    for step, source in zip(job.enrichments, exemplars):
        kwargs |= {
            "exemplar": source,
            "min_seconds": min_seconds(step.source.parameters(job.inputs)),
        }
    for rule in job.eligibility.rules:
        kwargs |= {"site_equals": rule.value}
    limit = None if job.denominator_limit is None else int(job.denominator_limit)
    excluded_sites = job.eligibility.exclude
    return TableJob(
        job_no,
        job.name,
        primary,
        job.selection,
        job.labels,
        limit,
        excluded_sites,
        **kwargs,
    )


def _fits_job_table(job: Job) -> bool:
    def uses_default_measures(selection: Selection | None) -> bool:
        return selection is not None and (selection.calc_col, selection.den_col) == (
            "calc",
            "den",
        )

    def is_left_join_on_key(step: Comparison | Enrichment) -> bool:
        return list(step.on or [_KEY]) == [_KEY] and step.how == "left"

    rules = job.eligibility.rules
    return (
        (job.key, job.eligibility.site_col) == (_KEY, "site")
        and not job.eligibility.exclude_patterns
        and max(len(rules), len(job.comparisons), len(job.enrichments)) <= 1
        and all(
            (rule.column, rule.op, type(rule.value)) == ("site", "==", str)
            for rule in rules
        )
        and all(
            map(
                uses_default_measures,
                [job.selection, *(step.selection for step in job.comparisons)],
            )
        )
        and all(step.name == job.keep_flagged != PRIMARY for step in job.comparisons)
        and all(set(step.map_columns) <= {LINK} for step in job.enrichments)
        and all(map(is_left_join_on_key, [*job.comparisons, *job.enrichments]))
    )


def _resolve_layout(plan: JobPlan) -> Layout | None:
    """Map each output column to its source column, or return None if any cannot be mapped."""
    job = plan.job
    metric_cols = {name: name for name in (*DIMENSIONS, *MEASURES)}
    metric_cols |= {"client_code": "client", "unit_code": "business_unit"}
    column_map = {
        name: name for name in (_KEY, "percentile", "cohort", "coaching_override")
    }
    column_map |= {**metric_cols, LINK: "reference_link"}
    for step in job.comparisons:
        column_map |= {
            prefixed(step.name, name): f"second_{source}"
            for name, source in metric_cols.items()
        }
        column_map[prefixed(step.name, FLAG)] = FLAG
    for name in MEASURES if job.promote else ():
        column_map |= {prefixed(PRIMARY, name): name, name: f"second_{name}"}
    for step in job.enrichments:
        column_map[step.map_columns.get(LINK, LINK)] = "example_link"
    if not column_map.keys() >= set(plan.columns):
        return None
    return tuple((name, column_map[name]) for name in plan.columns)
