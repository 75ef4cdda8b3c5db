"""Parse and run YAML job files, where a job can have any number of comparisons and enrichments."""

from __future__ import annotations

import logging
import posixpath
import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

import yaml
from pyspark.sql import SparkSession

from cohortsmith.errors import InvalidJobError, JobWarning
from cohortsmith.operators.filters import Eligibility
from cohortsmith.operators.selection import Labels, Selection
from cohortsmith.plans.bundling import stage_batchable_jobs
from cohortsmith.plans.job import UNNAMED, Comparison, Enrichment, Job, Source
from cohortsmith.plans.kinds import SourceKinds
from cohortsmith.plans.publishing import OnPublished, Publisher, StagedJob
from cohortsmith.plans.report import (
    VALIDATED,
    JobReport,
    raise_if_cancelled,
    require_job_name,
)
from cohortsmith.plans.roll_forward import roll_job
from cohortsmith.plans.runner import JobPlan
from cohortsmith.sinks.location import Location
from cohortsmith.sinks.outputs import OutputFolder, check_format
from cohortsmith.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maps each key in a `selection` section to its `Selection` option.
_SELECTION_KEYS = {
    "outlier_limit_target": "basis",
    "outlier_limit": "cut",
    "metric_direction": "direction",
    "outlier_side": "side",
    "calc_col": "calc_col",
    "den_col": "den_col",
}


class _ConfigSection:
    """A job file section that tracks which keys have been read.

    A missing, null or `[]` section is treated as empty. Null values fall back to their defaults.
    """

    def __init__(self, content: Any, path: str):
        if content and not isinstance(content, Mapping):
            raise InvalidJobError(f"{path} must be a mapping, not {content!r}")
        # YAML parses an unquoted `on` as boolean true.
        self._content = {
            "on" if key is True else key: v for key, v in (content or {}).items()
        }
        self._path = path
        self._unread = list(self._content)
        self._children: list[_ConfigSection] = []

    def __bool__(self) -> bool:
        return bool(self._content)

    def get(self, key: str, default: Any = None) -> Any:
        if key in self._unread:
            self._unread.remove(key)
        value = self._content.get(key)
        return default if value is None else value

    def values(self, key: str) -> dict[str, Any]:
        """Return a mapping with user-defined keys, which are never reported as unknown."""
        return _ConfigSection(self.get(key), f"{self._path}.{key}")._content

    def block(self, key: str) -> _ConfigSection:
        self._children.append(_ConfigSection(self.get(key), f"{self._path}.{key}"))
        return self._children[-1]

    def blocks(self, key: str) -> list[_ConfigSection]:
        sections = [
            _ConfigSection(item, f"{self._path}.{key}") for item in self.items(key)
        ]
        self._children += sections
        return sections

    def items(self, key: str) -> list[Any]:
        """Return the value as a list, wrapping a single item if needed."""
        value = self.get(key) or []
        return list(value) if isinstance(value, (list, tuple)) else [value]

    def unread_keys(self) -> list[str]:
        key_paths = [f"{self._path}.{key}" for key in self._unread]
        return key_paths + [
            key for child in self._children for key in child.unread_keys()
        ]


@dataclass(frozen=True)
class JobFile:
    """A loaded job file. Jobs are kept as raw mappings so an invalid one cannot fail the rest."""

    jobs: Sequence[Mapping[str, Any]]
    default_inputs: Mapping[str, Any]
    templates_dir: str
    output_dir: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> JobFile:
        """Read a YAML job file, resolving relative directories against the file's directory."""
        location = Location(spark, path)
        if not location.exists():
            raise InvalidJobError(f"there is no job file at {path}")
        return cls.of(
            yaml.safe_load(location.read_text()), posixpath.dirname(str(path))
        )

    @classmethod
    def of(cls, content: Mapping[str, Any], base_dir: str = "") -> JobFile:
        if not isinstance(content, Mapping):
            raise InvalidJobError(
                "a job file must be a mapping with the keys defaults and jobs"
            )
        root = _ConfigSection(content, "file")
        defaults = root.block("defaults")
        job_file = cls(
            jobs=root.items("jobs"),
            default_inputs=defaults.values("inputs"),
            templates_dir=_resolve_path(
                base_dir, defaults.get("sql_templates_dir", "sql_templates")
            ),
            output_dir=_resolve_path(base_dir, defaults.get("output_dir", "outputs")),
        )
        _warn_unknown_keys(root)
        return job_file

    @property
    def names(self) -> list[str]:
        return [_get_job_name(content) for content in self.jobs]

    def job(self, index: int) -> Job:
        """Parse the job at the given zero-based index."""
        return parse_job(self.jobs[index], self.default_inputs, self.templates_dir)


def parse_job(
    content: Mapping[str, Any],
    default_inputs: Mapping[str, Any] | None = None,
    templates_dir: str = "",
) -> Job:
    """Parse a job file entry into a `Job`. See the README for the supported keys."""
    entry = _ConfigSection(content, f"job {_get_job_name(content)!r}")
    inputs = {**(default_inputs or {}), **entry.values("inputs")}
    eligibility = entry.block("eligibility")
    output = entry.block("output")
    job = Job(
        name=str(entry.get("name") or UNNAMED),
        source=_parse_source(entry, templates_dir),
        inputs=inputs,
        denominator_limit=entry.block("validity").get("denominator_limit"),
        eligibility=Eligibility(
            exclude=eligibility.items("site_exclude_contains"),
            exclude_patterns=eligibility.items("site_exclude_patterns"),
            rules=eligibility.items("filters"),
            site_col=eligibility.get("site_col", "site"),
        ),
        selection=_parse_selection(entry.block("selection")),
        labels=Labels(
            inputs.get("cohort_id"),
            entry.get("coaching_override"),
            entry.get("reference_link"),
        ),
        comparisons=[
            _parse_comparison(section, templates_dir)
            for section in entry.blocks("comparisons")
        ],
        keep_flagged=output.get("filter_to_comparison_outliers"),
        promote=output.get("promote_comparison_metrics"),
        keep_original=bool(output.get("keep_original_primary_metrics", True)),
        enrichments=[
            _parse_enrichment(section, templates_dir)
            for section in entry.blocks("enrichments")
        ],
        key=entry.get("key", "expert_id"),
    )
    _warn_unknown_keys(entry)
    return job


def run_job_file(
    job_file: JobFile,
    warehouse: Warehouse,
    *,
    only: str | None = None,
    dry_run: bool = False,
    run_date: date | None = None,
    weeks_later: int = 0,
    run_id: str | None = None,
    format: str = "parquet",
    kinds: SourceKinds | None = None,
    on_placed: OnPublished | None = None,
) -> list[JobReport]:
    """Run all jobs in the file, or those whose name matches `only`. A dry run only validates.

    All jobs are validated before any fact data is read. Jobs that can be expressed as job table
    rows then run as a single batch plan, and the rest share scans of their built-in sources. A
    job that fails during validation or execution is reported without stopping the others.
    As in `run_weekly`, `weeks_later` rolls the jobs forward, `run_id` resumes a run, and
    `on_placed` is called for each published output.
    """
    require_job_name(only, job_file.names)
    check_format(format)
    run_date = run_date or date.today()
    kinds = kinds or SourceKinds()
    plans = {}
    reports = {}
    for job_no, name in enumerate(job_file.names, start=1):
        if only in (None, name):
            try:
                job = job_file.job(job_no - 1)
                job = roll_job(job, run_date, weeks_later) if weeks_later else job
                plans[job_no] = JobPlan(job, warehouse, kinds)
                reports[job_no] = JobReport(job_no, name, VALIDATED)
            except Exception as error:
                reports[job_no] = JobReport.failure(job_no, name, error)
    if dry_run:
        return list(reports.values())

    folder = OutputFolder(warehouse.spark, job_file.output_dir)
    publisher = Publisher(folder, run_date, run_id, on_placed)
    for job_no in plans.keys() & publisher.receipts.keys():
        reports[job_no] = publisher.earlier_report(job_no, plans.pop(job_no).job.name)
    for job_no, result in _stage_in_order(plans, warehouse, kinds, folder, format):
        if isinstance(result, Exception):
            reports[job_no] = JobReport.failure(job_no, plans[job_no].job.name, result)
        else:
            (reports[job_no],) = publisher.publish([result])
    publisher.record(list(reports.values()))
    return list(reports.values())


def _stage_in_order(
    plans: Mapping[int, JobPlan],
    warehouse: Warehouse,
    kinds: SourceKinds,
    folder: OutputFolder,
    format: str,
) -> Iterator[tuple[int, StagedJob | Exception]]:
    """Yield each job's staged cohort or error in order. Unbatched jobs are computed lazily."""
    try:
        results = stage_batchable_jobs(plans, warehouse, kinds, folder, format)
    except Exception as error:
        raise_if_cancelled(error)
        logger.warning(
            "the common plan failed; each job will run on its own", exc_info=error
        )
        results = {}
    unbatched_jobs = [
        plan.job for job_no, plan in plans.items() if job_no not in results
    ]
    kinds = _try_share_scans(kinds, unbatched_jobs, warehouse)
    for job_no, plan in plans.items():
        if job_no not in results:
            try:
                stage_result = plan.stage(folder, format, kinds)
                results[job_no] = StagedJob(
                    job_no, plan.job.name, plan.job.labels.cohort_id, *stage_result
                )
            except Exception as error:
                raise_if_cancelled(error)
                results[job_no] = error
        yield job_no, results[job_no]


def _try_share_scans(
    kinds: SourceKinds, jobs: Sequence[Job], warehouse: Warehouse
) -> SourceKinds:
    """Share scans, falling back to per-job reads so one job's bad data cannot fail the rest."""
    try:
        return kinds.sharing_scans(jobs, warehouse)
    except Exception as error:
        raise_if_cancelled(error)
        logger.warning("a shared scan failed; each job will read its own sources")
        return kinds


def _get_job_name(content: Any) -> str:
    return str(isinstance(content, Mapping) and content.get("name") or UNNAMED)


def _parse_source(section: _ConfigSection, templates_dir: str) -> Source:
    query = section.block("query")
    template = query.get("sql_template")
    return Source(
        kind=query.get("query_type"),
        inputs=section.values("inputs_override"),
        sql_template=template and _resolve_path(templates_dir, template),
        extra_params=query.values("extra_params"),
    )


def _parse_selection(section: _ConfigSection) -> Selection:
    return Selection.of(
        **{option: section.get(key) for key, option in _SELECTION_KEYS.items()}
    )


def _parse_comparison(section: _ConfigSection, templates_dir: str) -> Comparison:
    flag = section.block("selection") or section.block("flag")
    join = section.block("join")
    selection = replace(
        _parse_selection(flag), denominator_limit=flag.get("denominator_limit", 1)
    )
    return Comparison(
        name=section.get("name", "comparison"),
        source=_parse_source(section, templates_dir),
        selection=selection if flag else None,
        on=join.items("on"),
        how=join.get("how", "left"),
    )


def _parse_enrichment(section: _ConfigSection, templates_dir: str) -> Enrichment:
    join = section.block("join")
    return Enrichment(
        name=section.get("name", "enrichment"),
        source=_parse_source(section, templates_dir),
        map_columns=section.values("map_columns"),
        on=join.items("on"),
        how=join.get("how", "left"),
    )


def _resolve_path(base_dir: str, path: str) -> str:
    return path if "://" in path else posixpath.join(base_dir, path)


def _warn_unknown_keys(section: _ConfigSection) -> None:
    if unknown := section.unread_keys():
        warnings.warn(
            f"unknown keys are ignored: {', '.join(unknown)}", JobWarning, stacklevel=3
        )
