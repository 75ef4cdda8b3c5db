"""The weekly job table: one row per job, with a fixed schema so jobs can run as a single plan."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import InvalidJobError
from cohortsmith.operators.selection import Labels, Selection
from cohortsmith.plans.job import UNNAMED
from cohortsmith.plans.kinds import (
    EXEMPLAR_KINDS,
    METRIC_KINDS,
    BuiltInSource,
    get_kind,
    min_seconds,
)
from cohortsmith.plans.report import (
    JobReport,
    require_job_name,
    warn_of_self_comparison,
)
from cohortsmith.scope import Scope
from cohortsmith.sources.schemas import check_schema

# Job settings are embedded in the query plan, so larger tables are read and run in pages.
JOBS_PER_PLAN = 5_000


@dataclass(frozen=True)
class Measurement:
    """A built-in source kind and scope. Jobs with the same measurement share its rows."""

    kind: str
    scope: Scope


@dataclass(frozen=True)
class TableJob:
    """A validated job table row: a selection with at most one comparison and one exemplar."""

    job_no: int
    name: str
    primary: Measurement
    selection: Selection = Selection()
    labels: Labels = Labels()
    denominator_limit: int | None = None
    site_exclude: Sequence[str] = ()
    site_equals: str | None = None
    comparison: Measurement | None = None
    comparison_selection: Selection = Selection()
    exemplar: Measurement | None = None
    min_seconds: int | None = None

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> TableJob:
        """Parse a job table row, raising `InvalidJobError` on the first validation error."""
        comparison = row["comparison"]
        exemplar = row["exemplar"]
        job = cls(
            job_no=row["job_no"],
            name=_get_job_name(row),
            primary=_parse_measurement(METRIC_KINDS, row, row),
            selection=_parse_selection(row),
            labels=Labels(
                row["cohort_id"], row["coaching_override"], row["reference_link"]
            ),
            denominator_limit=row["denominator_limit"],
            site_exclude=[
                text for text in row["site_exclude"] or () if text is not None
            ],
            site_equals=row["site_equals"],
            comparison=comparison and _parse_measurement(METRIC_KINDS, comparison, row),
            comparison_selection=_parse_selection(comparison or {}),
            exemplar=exemplar and _parse_measurement(EXEMPLAR_KINDS, exemplar, row),
            min_seconds=exemplar and min_seconds(exemplar),
        )
        has_site_rule = row["site_exclude"] or row["site_equals"] is not None
        if has_site_rule and METRIC_KINDS[job.primary.kind].site is None:
            raise InvalidJobError(
                f"kind {job.primary.kind!r} has no site to apply a rule to"
            )
        return job

    @property
    def table_names(self) -> list[str]:
        """The warehouse tables that this job reads."""
        sources = [METRIC_KINDS[m.kind] for m in (self.primary, self.comparison) if m]
        if self.exemplar:
            sources.append(EXEMPLAR_KINDS[self.exemplar.kind])
        return [name for source in sources for name in source.tables]

    def primary_only(self) -> TableJob:
        """Return a copy of this job without its comparison and exemplar."""
        return replace(self, comparison=None, exemplar=None)


def iter_job_pages(
    job_specs: DataFrame, only: str | None = None, size: int = JOBS_PER_PLAN
) -> Iterator[tuple[list[TableJob], list[JobReport]]]:
    """Yield pages of up to `size` jobs in `job_no` order, optionally filtered to the name `only`.

    Each page holds the valid jobs and a failure report for each invalid one. At least one page
    is yielded, even for an empty table.
    """
    specs_df = check_schema(job_specs, "job_specs")
    if size < 1:
        raise InvalidJobError("a plan needs room for at least one job")
    name_col = F.coalesce("job_name", F.lit(UNNAMED))
    jobs_df = specs_df if only is None else specs_df.filter(name_col == only)
    rows = jobs_df.orderBy("job_no").take(size + 1)
    job_numbers = {row.job_no for row in rows} - {None}
    duplicates_df = jobs_df.groupBy("job_no").count().filter("count > 1")
    if len(job_numbers) < len(rows) or (
        len(rows) > size and not duplicates_df.isEmpty()
    ):
        raise InvalidJobError("every job needs a job_no of its own")
    if only is not None and not rows:
        require_job_name(
            only, [name for (name,) in specs_df.select(name_col).distinct().take(size)]
        )
    while True:
        yield _validate([row.asDict(recursive=True) for row in rows[:size]])
        if len(rows) <= size:
            return
        rows = (
            jobs_df.filter(F.col("job_no") >= rows[size].job_no)
            .orderBy("job_no")
            .take(size + 1)
        )


def _validate(
    specs: Sequence[Mapping[str, Any]],
) -> tuple[list[TableJob], list[JobReport]]:
    jobs, failures = [], []
    for spec in specs:
        try:
            jobs.append(TableJob.from_row(spec))
        except InvalidJobError as error:
            failures.append(
                JobReport.failure(spec["job_no"], _get_job_name(spec), error)
            )
    for job in jobs:
        if job.comparison and _lowercase_metric(job.comparison) == _lowercase_metric(
            job.primary
        ):
            warn_of_self_comparison(job.name)
    return jobs, failures


def _get_job_name(row: Mapping[str, Any]) -> str:
    return UNNAMED if row["job_name"] is None else row["job_name"]


def _parse_measurement(
    kinds: Mapping[str, BuiltInSource],
    spec: Mapping[str, Any],
    job_row: Mapping[str, Any],
) -> Measurement:
    """Parse a source spec into a `Measurement`. Null inputs fall back to the job's values."""
    source = get_kind(kinds, spec["kind"])
    inputs = {
        **job_row,
        **{name: value for name, value in spec.items() if value is not None},
    }
    return Measurement(spec["kind"], source.scope(inputs))


def _parse_selection(spec: Mapping[str, Any]) -> Selection:
    return Selection.of(**(spec.get("selection") or {}))


def _lowercase_metric(measurement: Measurement) -> Measurement:
    scope = measurement.scope
    return replace(
        measurement, scope=replace(scope, metric=scope.metric and scope.metric.lower())
    )
