"""Runs one job: source, validity, eligibility, selection, comparisons, shaping and enrichment."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from cohortsmith.errors import require_columns
from cohortsmith.functions.columns import column
from cohortsmith.metrics.exemplars import restrict_tags_to_members
from cohortsmith.operators import comparison as compare
from cohortsmith.operators.aggregates import MEASURES
from cohortsmith.operators.filters import is_valid
from cohortsmith.operators.joins import restrict_to_cohort
from cohortsmith.operators.selection import cohort_order, label_cohort, select_cohort
from cohortsmith.plans.job import Inputs, Job, Source
from cohortsmith.plans.kinds import BuiltInExemplar, SourceKinds
from cohortsmith.plans.report import StageCounts, count_stages, warn_of_self_comparison
from cohortsmith.sinks.outputs import (
    OutputFolder,
    StagedOutput,
    check_format,
    output_name,
)
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.parameters import create_empty_like
from cohortsmith.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The output is sorted by the primary metric, even after a comparison has replaced it.
_SORT_VALUE = "_sort_value"

Materializer = Callable[[DataFrame], DataFrame]
SourceLoader = Callable[[Source, Inputs, Warehouse], DataFrame]


@dataclass(frozen=True)
class JobResult:
    """A job's cohort and stage counts. Once published, the cohort is read from its output."""

    cohort: DataFrame
    counts: StageCounts
    output_name: str | None = None


class JobPlan:
    """An execution plan that binds a job to warehouse tables.

    The constructor dry-runs every stage on empty DataFrames. This validates the job and resolves
    the cohort's output `columns` before any fact data is read.

    Comparison and enrichment sources can read the `cohort` table, which holds the distinct
    non-null ids of the selected members (for comparisons) or the final members (for enrichments).
    """

    def __init__(self, job: Job, tables: Warehouse, kinds: SourceKinds | None = None):
        self.job = job
        self._tables = tables
        self._kinds = kinds or SourceKinds()
        source_df = self._as_primary(
            self._kinds.rehearse(job.source, job.inputs, tables)
        )
        self._valid = is_valid(source_df, job.denominator_limit, job.selection.den_col)
        self._eligible = self._valid & job.eligibility.condition(source_df)
        dry_run_df = self._stages(
            source_df, self._kinds.rehearse, store=create_empty_like
        )
        self.columns = dry_run_df.drop(_SORT_VALUE).columns
        if any(step.source.repeats(job.source, job.inputs) for step in job.comparisons):
            warn_of_self_comparison(job.name)

    def compute(self) -> JobResult:
        """Compute the cohort, most extreme member first, without publishing it."""
        source_df, cohort = self._cohort(self._kinds)
        cohort = materialize(cohort) if self.job.enrichments else cohort
        return JobResult(self._in_order(cohort), self._count(source_df, cohort))

    def stage(
        self, folder: OutputFolder, format: str, kinds: SourceKinds | None = None
    ) -> tuple[StagedOutput, StageCounts]:
        """Write the cohort to staging and count it. Pass `kinds` to share scans across jobs."""
        source_df, cohort = self._cohort(kinds or self._kinds)
        staged = folder.stage(self._in_order(cohort), format)
        return staged, self._count(source_df, staged.read())

    def run(
        self, output_dir: str, run_date: date | None = None, format: str = "parquet"
    ) -> JobResult:
        """Publish the cohort as a new dated version, recording stage counts in its metadata."""
        folder = OutputFolder(self._tables.spark, output_dir)
        staged, counts = self.stage(folder, check_format(format))
        name = output_name(
            self.job.name, self.job.labels.cohort_id, run_date or date.today()
        )
        version = folder.publish_staged(staged, name, {"counts": asdict(counts)})
        return JobResult(folder.read(version), counts, version)

    def _cohort(self, kinds: SourceKinds) -> tuple[DataFrame, DataFrame]:
        """Return the source rows and the cohort. Sources of the same built-in kind share a scan."""
        job = self.job
        kinds = kinds.sharing_scans([job], self._tables)
        df = kinds.open(job.source, job.inputs, self._tables)
        df = self._as_primary(df if kinds.is_stored(job.source) else materialize(df))
        return df, self._stages(df, kinds.open, store=materialize)

    def _count(self, source_df: DataFrame, cohort: DataFrame) -> StageCounts:
        counts = StageCounts(
            *count_stages(source_df, self._valid, self._eligible, cohort).first()
        )
        logger.info("job %s: %s", self.job.name, counts)
        return counts

    def _stages(
        self, df: DataFrame, load_source: SourceLoader, store: Materializer
    ) -> DataFrame:
        """Apply all stages, using `store` to materialize DataFrames that are reused downstream."""
        job = self.job
        members = select_cohort(df.filter(self._eligible), job.selection)
        if job.comparisons or job.enrichments:
            members = store(members)
        members = members.withColumn(_SORT_VALUE, job.selection.sort_value())
        cohort = self._shape(
            self._compare(label_cohort(members, job.labels), load_source, store)
        )
        if job.comparisons and job.enrichments:
            cohort = store(cohort)
        return self._enrich(cohort, load_source)

    def _compare(
        self, members: DataFrame, load_source: SourceLoader, store: Materializer
    ) -> DataFrame:
        key, cohort = self.job.key, members
        for step in self.job.comparisons:
            metric_df = load_source(
                step.source, self.job.inputs, self._with_cohort(members)
            )
            right_df = restrict_to_cohort(metric_df, members, key)
            join_keys = step.on or [key]
            cohort = compare.attach_comparison(
                cohort, right_df, step.name, join_keys, step.how, key
            )
            if step.selection:
                cohort = compare.flag_comparison_outliers(
                    store(cohort), step.name, step.selection, key
                )
        return cohort

    def _shape(self, cohort: DataFrame) -> DataFrame:
        if self.job.keep_flagged:
            cohort = compare.keep_flagged(cohort, self.job.keep_flagged)
        if self.job.promote:
            cohort = compare.promote_metrics(
                cohort, self.job.promote, self.job.keep_original
            )
        return cohort

    def _enrich(self, members: DataFrame, load_source: SourceLoader) -> DataFrame:
        key, cohort = self.job.key, members
        for step in self.job.enrichments:
            tables = self._with_cohort(members)
            is_exemplar = isinstance(self._kinds.built_in(step.source), BuiltInExemplar)
            if is_exemplar and key == "expert_id":
                tables = restrict_tags_to_members(tables, members)
            lookup = load_source(step.source, self.job.inputs, tables)
            right_df = (
                restrict_to_cohort(lookup, members, key)
                if key in lookup.columns
                else lookup
            )
            join_keys = step.on or [key]
            cohort = compare.enrich(
                cohort, right_df, step.map_columns, join_keys, step.how, key
            )
        return cohort

    def _with_cohort(self, members: DataFrame) -> Warehouse:
        require_columns(members, [self.job.key], "a cohort")
        key = column(self.job.key)
        return self._tables.bind(
            cohort=members.select(key).filter(key.isNotNull()).distinct()
        )

    def _in_order(self, cohort: DataFrame) -> DataFrame:
        sortable = [
            field.name
            for field in cohort.schema
            if isinstance(field.dataType, AtomicType)
        ]
        tie_breakers = sorted(sortable, key=lambda name: name != self.job.key)
        return cohort.orderBy(*cohort_order(F.col(_SORT_VALUE), tie_breakers)).drop(
            _SORT_VALUE
        )

    def _as_primary(self, df: DataFrame) -> DataFrame:
        """Add a null `site` column to built-in sources without one, so site rules still apply."""
        built_in = self._kinds.built_in(self.job.source)
        if built_in is None or built_in.site != "blank":
            return df
        dimensions = [name for name in df.columns if name not in MEASURES]
        return df.select(
            *dimensions, F.lit(None).cast("string").alias("site"), *MEASURES
        )


def validate_job(job: Job, tables: Warehouse, kinds: SourceKinds | None = None) -> Job:
    """Validate the options, inputs and columns of `job` and return it. No fact data is read."""
    return JobPlan(job, tables, kinds).job


def run_job(
    job: Job,
    tables: Warehouse,
    output_dir: str,
    run_date: date | None = None,
    format: str = "parquet",
    kinds: SourceKinds | None = None,
) -> JobResult:
    """Validate `job`, run it and publish its cohort under `output_dir`."""
    return JobPlan(job, tables, kinds).run(output_dir, run_date, format)
