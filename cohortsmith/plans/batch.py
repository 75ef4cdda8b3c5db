"""Run all jobs in the job table as a single query plan.

Job settings are held in a DataFrame. Each source kind is computed once for all scopes required by
any job or comparison. The settings are joined to the results, and all jobs are ranked together,
grouped by `job_no`. The number of scans and shuffles does not grow with the number of jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.columns import is_true
from cohortsmith.functions.text import contains_ignoring_case
from cohortsmith.metrics.exemplars import restrict_tags_to_members
from cohortsmith.operators.aggregates import MEASURES, union_feeds
from cohortsmith.operators.joins import lookup_join, null_safe_join
from cohortsmith.operators.ranking import percentile_rank
from cohortsmith.operators.selection import Selection, in_tails
from cohortsmith.plans.job_table import Measurement, TableJob
from cohortsmith.plans.kinds import EXEMPLAR_KINDS, METRIC_KINDS
from cohortsmith.plans.measuring import MeasurementResults, measure_all
from cohortsmith.plans.report import StageCounts, count_stages
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.parameters import create_parameter_frame
from cohortsmith.sources.warehouse import Warehouse

DIMENSIONS = ("metric", "client", "business_unit", "site")
MEMBER_COLUMNS = (
    "job_no",
    "expert_id",
    "metric",
    "client",
    "site",
    *MEASURES,
    "percentile",
)
COHORT_COLUMNS = (
    *("job_no", "expert_id", "site", *MEASURES, "primary_calc", "percentile"),
    *("cohort", "coaching_override", "recording_link"),
)

_MEMBER_KEYS = ("expert_id", "job_no")
_SELECTION_TYPE = (
    "struct<ranks: boolean, at_most: double, at_least: double, den_floor: double>"
)
_SETTINGS_SCHEMA = f"""
    job_no bigint, source_no int, denominator_limit bigint, site_exclude array<string>,
    site_equals string, cut {_SELECTION_TYPE}, comparison_no int, comparison_cut {_SELECTION_TYPE}, exemplar_no int,
    min_seconds double, cohort string, coaching_override string, reference_link string"""
_MEASUREMENT_SCHEMA = """
    source_no int, expert_id string, metric string, client string, business_unit string,
    site string, num bigint, den bigint, calc double"""
_EXEMPLAR_SCHEMA = (
    "source_no int, expert_id string, length_sec bigint, recording_link string"
)


@dataclass(frozen=True)
class JobBatch:
    """Pipeline stages for a batch of jobs. Each stage is computed lazily, at most once.

    A failed source raises its error unless `tolerant` is set. In that case, the jobs that depend
    on it are listed in `failures` and produce no rows or counts.
    """

    jobs: Sequence[TableJob]
    tables: Warehouse
    tolerant: bool = False

    def primary_cohorts(self) -> DataFrame:
        """Return the selected rows of every job, before any comparison is applied."""
        return self._members().select(*MEMBER_COLUMNS)

    @cached_property
    def details(self) -> DataFrame:
        """The final rows of every job, with their primary measures, labels and `example_link`.

        Comparison columns are prefixed with `second_`. Sorting by `sort_value` puts the most
        extreme member first.
        """
        label_cols = (
            "cohort",
            "coaching_override",
            "reference_link",
            "exemplar_no",
            "min_seconds",
        )
        successful_jobs = self._settings.filter(
            ~F.col("job_no").isin(list(self.failures))
        )
        labelled = self._final_members.join(
            successful_jobs.select("job_no", *label_cols), "job_no"
        )
        examples = self._examples.rows.withColumnRenamed("source_no", "exemplar_no")
        link = F.when(
            F.col("length_sec") >= F.col("min_seconds"), F.col("recording_link")
        )
        joined = lookup_join(labelled, examples, ["expert_id", "exemplar_no"], "left")
        return joined.withColumn("example_link", link)

    @cached_property
    def cohorts(self) -> DataFrame:
        """`details` in the job table's output schema.

        Jobs with a comparison report its measures. `recording_link` is the example link for jobs
        with an exemplar, and the reference link otherwise.
        """
        has_comparison, has_example = (
            F.col(n).isNotNull() for n in ("comparison_no", "exemplar_no")
        )
        link = F.when(has_example, F.col("example_link")).otherwise(
            F.col("reference_link")
        )
        output_cols = {
            m: F.when(has_comparison, F.col(f"second_{m}")).otherwise(F.col(m))
            for m in MEASURES
        }
        output_cols |= {
            "primary_calc": F.when(has_comparison, F.col("calc")),
            "recording_link": link,
        }
        return self.details.withColumns(output_cols).select(
            *COHORT_COLUMNS, "sort_value"
        )

    @cached_property
    def failures(self) -> dict[int, Exception]:
        """Errors of the jobs with a failed source, keyed by job number."""
        metric_errors = self._measured.errors
        example_errors = self._examples.errors
        errors = (
            metric_errors.get(job.primary)
            or metric_errors.get(job.comparison)
            or example_errors.get(job.exemplar)
            for job in self.jobs
        )
        return {job.job_no: error for job, error in zip(self.jobs, errors) if error}

    @cached_property
    def counts(self) -> dict[int, StageCounts]:
        """Row counts after each stage, keyed by job number."""
        valid = _is_valid()
        eligible = _is_valid() & _is_eligible()
        totals = count_stages(
            self._candidates(), valid, eligible, self._final_members, ["job_no"]
        )
        counts_by_job = {
            job_no: StageCounts(*counts) for job_no, *counts in totals.collect()
        }
        successful_job_nos = (
            job.job_no for job in self.jobs if job.job_no not in self.failures
        )
        return {
            job_no: counts_by_job.get(job_no, StageCounts())
            for job_no in successful_job_nos
        }

    def trace(self) -> DataFrame:
        """Return every job's source rows with a `verdict`: "selected" or the exclusion reason."""
        selection = F.col("cut")
        exclusion_reason = (
            F.when(~is_true(_is_valid()), "below_denominator_limit")
            .when(~is_true(_is_eligible()), "site_excluded")
            .when(~is_true(F.col("den") >= selection["den_floor"]), "not_measured")
        )
        candidates = self._candidates().select(
            *MEMBER_COLUMNS[:-1], selection, exclusion_reason.alias("barred")
        )
        value = F.when(selection["ranks"] & F.col("barred").isNull(), F.col("calc"))
        final_keys = (
            self._final_members.select(*_MEMBER_KEYS)
            .distinct()
            .withColumn("final", F.lit(True))
        )
        verdict = (
            F.when(F.col("barred").isNotNull(), F.col("barred"))
            .when(~_passes_selection(selection, "calc"), "missed_cut")
            .when(F.col("final"), "selected")
            .otherwise("failed_comparison")
        )
        joined = null_safe_join(
            percentile_rank(candidates, value, ["job_no"]),
            final_keys,
            _MEMBER_KEYS,
            "left",
        )
        return joined.select(*MEMBER_COLUMNS, verdict.alias("verdict"))

    def _candidates(self) -> DataFrame:
        rule_cols = (
            "source_no",
            "denominator_limit",
            "site_exclude",
            "site_equals",
            "cut",
        )
        return self._measured.rows.join(
            self._settings.select("job_no", *rule_cols), "source_no"
        )

    def _members(self) -> DataFrame:
        selection = F.col("cut")
        eligible = self._candidates().filter(_is_valid() & _is_eligible())
        members = _apply_selection(
            eligible.select(*_MEMBER_KEYS, *DIMENSIONS, *MEASURES, selection),
            selection,
            "calc",
            "den",
        )
        value = _selection_value(selection, "calc")
        sort_value = F.when(selection["at_least"].isNull(), value).otherwise(-value)
        return members.select(
            *MEMBER_COLUMNS, "business_unit", sort_value.alias("sort_value")
        )

    @cached_property
    def _final_members(self) -> DataFrame:
        """Join members to their comparison rows, keeping all rows of each selected expert."""
        comparison_df = self._measured.rows.select(
            F.col("source_no").alias("comparison_no"),
            "expert_id",
            *(F.col(name).alias(f"second_{name}") for name in (*DIMENSIONS, *MEASURES)),
        )
        comparison_nos = sorted(
            {self._sources[job.comparison] for job in self.jobs if job.comparison}
        )
        comparison_df = comparison_df.filter(
            F.col("comparison_no").isin(comparison_nos)
        )
        members = self._members().join(
            self._settings.select("job_no", "comparison_no", "comparison_cut"), "job_no"
        )
        pairs = materialize(
            lookup_join(members, comparison_df, ["expert_id", "comparison_no"], "left")
        )
        if not comparison_nos:
            return pairs
        selected = _apply_selection(
            pairs, F.col("comparison_cut"), "second_calc", "second_den"
        )
        flagged = lookup_join(
            pairs, selected.select(*_MEMBER_KEYS).distinct(), _MEMBER_KEYS
        )
        return materialize(
            union_feeds([flagged, pairs.filter(F.col("comparison_no").isNull())])
        )

    @cached_property
    def _examples(self) -> MeasurementResults:
        """Look up recordings only for the final members of jobs that have an exemplar."""
        exemplar_jobs = self._settings.filter(F.col("exemplar_no").isNotNull()).select(
            "job_no"
        )
        tables = restrict_tags_to_members(
            self.tables, self._final_members.join(exemplar_jobs, "job_no")
        )
        min_seconds = min(
            (job.min_seconds for job in self.jobs if job.exemplar), default=None
        )
        results = measure_all(
            EXEMPLAR_KINDS, self._exemplars, tables, _EXEMPLAR_SCHEMA, min_seconds
        )
        return self._accepted(results)

    @cached_property
    def _sources(self) -> dict[Measurement, int]:
        return _index_measurements(
            source for job in self.jobs for source in (job.primary, job.comparison)
        )

    @cached_property
    def _exemplars(self) -> dict[Measurement, int]:
        return _index_measurements(job.exemplar for job in self.jobs)

    @cached_property
    def _measured(self) -> MeasurementResults:
        results = measure_all(
            METRIC_KINDS, self._sources, self.tables, _MEASUREMENT_SCHEMA
        )
        return self._accepted(results)

    @cached_property
    def _settings(self) -> DataFrame:
        rows = [
            {
                "job_no": job.job_no,
                "source_no": self._sources[job.primary],
                "denominator_limit": job.denominator_limit,
                "site_exclude": job.site_exclude,
                "site_equals": job.site_equals,
                "cut": _selection_to_dict(job.selection),
                "comparison_no": self._sources.get(job.comparison),
                "comparison_cut": _selection_to_dict(job.comparison_selection),
                "exemplar_no": self._exemplars.get(job.exemplar),
                "min_seconds": job.min_seconds,
                "cohort": job.labels.cohort_id,
                "coaching_override": job.labels.coaching_override,
                "reference_link": job.labels.reference_link,
            }
            for job in self.jobs
        ]
        return create_parameter_frame(self.tables.spark, rows, _SETTINGS_SCHEMA)

    def _accepted(self, results: MeasurementResults) -> MeasurementResults:
        if results.errors and not self.tolerant:
            raise next(iter(results.errors.values()))
        return results


def _index_measurements(
    measurements: Iterable[Measurement | None],
) -> dict[Measurement, int]:
    distinct = dict.fromkeys(filter(None, measurements))
    return {measurement: index for index, measurement in enumerate(distinct)}


def _selection_to_dict(selection: Selection) -> dict[str, Any]:
    return {
        "ranks": selection.ranks,
        "at_most": selection.at_most,
        "at_least": selection.at_least,
        "den_floor": selection.denominator_limit,
    }


def _apply_selection(
    df: DataFrame, selection: Column, calc_col: str, den_col: str
) -> DataFrame:
    """Batch version of `select_cohort`, reading each job's criteria from the `selection` struct."""
    candidates = df.filter(F.col(den_col) >= selection["den_floor"])
    ranked = percentile_rank(
        candidates, F.when(selection["ranks"], F.col(calc_col)), by=["job_no"]
    )
    return ranked.filter(_passes_selection(selection, calc_col))


def _passes_selection(selection: Column, calc_col: str) -> Column:
    return in_tails(
        _selection_value(selection, calc_col),
        selection["at_most"],
        selection["at_least"],
    )


def _selection_value(selection: Column, calc_col: str) -> Column:
    return F.when(selection["ranks"], F.col("percentile")).otherwise(F.col(calc_col))


def _is_valid() -> Column:
    limit = F.col("denominator_limit")
    return limit.isNull() | (F.col("den") >= limit)


def _is_eligible() -> Column:
    is_excluded = F.exists(
        "site_exclude", lambda substring: contains_ignoring_case("site", substring)
    )
    required_site = F.col("site_equals")
    return ~is_true(is_excluded) & (
        required_site.isNull() | (F.col("site") == required_site)
    )
