"""Per-job status reports and row counts for a run."""

from __future__ import annotations

import logging
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, fields

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.errors import CohortError, InvalidJobError, JobWarning
from cohortsmith.sources.parameters import create_parameter_frame

logger = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
VALIDATED = "validated"

# Exceptions that fail a single job. Anything else is treated as a bug and aborts the run.
JOB_FAILURES = (CohortError, PySparkException, Py4JJavaError, OSError)

_SUMMARY_SCHEMA = """
    job_no bigint, job_name string, status string, rows_raw bigint, rows_valid bigint,
    rows_eligible bigint, rows_out bigint, output_name string, reason string"""


@dataclass(frozen=True)
class StageCounts:
    """Row counts at the source, after the denominator and eligibility filters, and at output."""

    rows_raw: int = 0
    rows_valid: int = 0
    rows_eligible: int = 0
    rows_out: int = 0


@dataclass(frozen=True)
class JobReport:
    """The outcome of one job. A failed job has a `reason` and no counts."""

    job_no: int
    job_name: str
    status: str
    counts: StageCounts | None = None
    output_name: str | None = None
    reason: str | None = None

    @classmethod
    def success(
        cls,
        job_no: int,
        job_name: str,
        counts: StageCounts,
        output_name: str | None = None,
    ) -> JobReport:
        logger.info("job %d (%s): %s, output %s", job_no, job_name, counts, output_name)
        return cls(job_no, job_name, SUCCESS, counts, output_name)

    @classmethod
    def failure(cls, job_no: int, job_name: str, error: Exception) -> JobReport:
        lines = str(getattr(error, "java_exception", error)).strip().splitlines()
        reason = lines[0] if lines else type(error).__name__
        logger.warning("job %d (%s) failed: %s", job_no, job_name, reason)
        logger.debug("details of the failure", exc_info=error)
        return cls(job_no, job_name, FAILED, reason=reason)


def count_stages(
    source_df: DataFrame,
    is_valid: Column,
    is_eligible: Column,
    cohort_df: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the `StageCounts` fields for a source and its final cohort, grouped by `by`."""
    flag_cols = [is_valid.alias("rows_valid"), is_eligible.alias("rows_eligible")]
    flags_df = source_df.select(
        *by, F.lit(True).alias("rows_raw"), *flag_cols
    ).unionByName(
        cohort_df.select(*by, F.lit(True).alias("rows_out")), allowMissingColumns=True
    )
    stages = [field.name for field in fields(StageCounts)]
    return flags_df.groupBy(*by).agg(
        *(F.count_if(stage).alias(stage) for stage in stages)
    )


def build_summary_df(spark: SparkSession, reports: Iterable[JobReport]) -> DataFrame:
    """Return one row per job with its status, stage counts, output name and failure reason."""
    rows = [
        vars(report) | (asdict(report.counts) if report.counts else {})
        for report in reports
    ]
    return create_parameter_frame(spark, rows, _SUMMARY_SCHEMA)


def raise_if_cancelled(error: Exception) -> None:
    """Re-raise a Spark cancellation so it aborts the run instead of failing a single job."""
    if "SPARK_JOB_CANCELLED" in str(error):
        raise error


def require_job_name(job_name: str | None, names: Sequence[str]) -> None:
    """Raise `InvalidJobError` if `job_name` is set but not in `names`."""
    if job_name is not None and job_name not in names:
        raise InvalidJobError(
            f"no job is named {job_name!r}; the jobs are {sorted(set(names))}"
        )


def warn_of_self_comparison(job_name: str) -> None:
    """Warn that a comparison duplicates the primary metric.

    A comparison with no metric of its own inherits the job's, which is often unintended.
    """
    message = f"job {job_name!r}: a comparison re-reads the primary metric"
    warnings.warn(message, JobWarning, stacklevel=3)
