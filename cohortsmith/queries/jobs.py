"""Standard weekly job configurations. Each query runs one job and returns its published cohort."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import null_to_zero
from cohortsmith.functions.text import canonical_id
from cohortsmith.metrics.calls import handling_seconds
from cohortsmith.metrics.kpi import NO_TRAINING_SITES
from cohortsmith.operators.aggregates import MEASURES, ratio_metric, union_feeds
from cohortsmith.operators.filters import Eligibility, scope_filter
from cohortsmith.operators.selection import Labels, Selection
from cohortsmith.plans.job import Comparison, Enrichment, Job, Source
from cohortsmith.plans.job_file import JobFile, run_job_file
from cohortsmith.plans.kinds import Inputs, SourceKinds
from cohortsmith.plans.report import build_summary_df
from cohortsmith.plans.roll_forward import backfill_job
from cohortsmith.plans.rolling import weekly_run_dates
from cohortsmith.plans.runner import run_job
from cohortsmith.queries.standard import (
    DATE_PARAMS,
    TOP_QUARTILE,
    KPI_COLUMNS,
    MOBILITY,
    PROGRAMME,
    RUN_DATE,
    SUPPORT,
    SUPPORT_CODES,
    resolve_output_folder,
)
from cohortsmith.scope import Scope
from cohortsmith.sources.warehouse import Warehouse

_MODULE_DIR_URI = f"file://{Path(__file__).resolve().parent}"
_REPORTS_BASE_URL = "https://reports.example.invalid"
_PROGRAMME_INPUTS = {**DATE_PARAMS, "client": PROGRAMME}

_LOW_ADHERENCE_COMPARISON = Comparison(
    "adherence",
    Source("adherence", SUPPORT_CODES),
    Selection("calc", 0.6, "higher_is_good", "worst"),
)

SLOW_RESOLUTION = Job(
    name="slow resolution",
    source=Source("metric"),
    inputs={**_PROGRAMME_INPUTS, "metric": "resolution time"},
    denominator_limit=10,
    eligibility=NO_TRAINING_SITES,
    selection=Selection("calc", 2000, "lower_is_good", "worst"),
    labels=Labels("29", "Pace", f"{_REPORTS_BASE_URL}/pace"),
)

MOST_CANCELLATIONS = Job(
    name="most cancellations",
    source=Source("metric"),
    inputs={**_PROGRAMME_INPUTS, "metric": "cancellation rate"},
    denominator_limit=1,
    eligibility=NO_TRAINING_SITES,
    selection=Selection("percentile", 0.8, "lower_is_good", "worst"),
    labels=Labels("29", "Retention", f"{_REPORTS_BASE_URL}/retention"),
)

ALL_ELIGIBLE_EXPERTS = Job(
    name="everyone",
    source=Source("metric"),
    inputs={**_PROGRAMME_INPUTS, "metric": "resolution time"},
    denominator_limit=10,
    eligibility=NO_TRAINING_SITES,
    selection=Selection("percentile", 0.0, "lower_is_good", "worst"),
    labels=Labels("16", "General", f"{_REPORTS_BASE_URL}/general"),
)

LOW_SENTIMENT_AND_CANCELLATIONS = Job(
    name="low sentiment and cancellations",
    source=Source("metric"),
    inputs={**_PROGRAMME_INPUTS, "metric": "sentiment"},
    denominator_limit=3,
    eligibility=NO_TRAINING_SITES,
    selection=Selection("calc", 80, "higher_is_good", "worst"),
    labels=Labels("13", "Trust", f"{_REPORTS_BASE_URL}/trust"),
    comparisons=[
        Comparison(
            "cancel",
            Source("metric", {"metric": "cancellation rate"}),
            Selection("calc", 0.5, "lower_is_good", "worst"),
        )
    ],
    keep_flagged="cancel",
    promote="cancel",
)

TWO_STAGE_SLOW_RESOLUTION = Job(
    name="slower half halved",
    source=Source("metric"),
    inputs={**_PROGRAMME_INPUTS, "metric": "resolution time"},
    denominator_limit=10,
    eligibility=NO_TRAINING_SITES,
    selection=Selection("percentile", 0.5, "lower_is_good", "worst"),
    labels=Labels("12", "Pace"),
    comparisons=[
        Comparison(
            "second",
            Source("metric"),
            Selection("percentile", 0.5, "higher_is_good", "worst"),
        )
    ],
    keep_flagged="second",
    promote="second",
    enrichments=[
        Enrichment("example", Source("longest_call", {**SUPPORT, "min_seconds": 1500}))
    ],
)

SITE_CALLBACKS = Job(
    name="callbacks Larkmere",
    source=Source("metric"),
    inputs={**_PROGRAMME_INPUTS, "metric": "callback rate"},
    denominator_limit=10,
    eligibility=Eligibility(rules=[("site", "==", "Larkmere")]),
    selection=TOP_QUARTILE,
    labels=Labels("6", "Callbacks", f"{_REPORTS_BASE_URL}/callbacks"),
    enrichments=[
        Enrichment(
            "example",
            Source("longest_transfer", SUPPORT),
            {"recording_link": "reference_link"},
        )
    ],
)

HIGH_SALES_LOW_ADHERENCE = Job(
    name="sells off script",
    source=Source("metric"),
    inputs={**_PROGRAMME_INPUTS, "metric": "sales rate"},
    denominator_limit=50,
    eligibility=NO_TRAINING_SITES,
    selection=Selection("percentile", 0.66, "higher_is_good", "best"),
    labels=Labels("16", "Checklist", f"{_REPORTS_BASE_URL}/checklist"),
    comparisons=[_LOW_ADHERENCE_COMPARISON],
    keep_flagged="adherence",
    promote="adherence",
)

LOW_SALES_LOW_ADHERENCE = Job(
    name="sells little",
    source=Source("metric"),
    inputs={**_PROGRAMME_INPUTS, "metric": "sales rate"},
    denominator_limit=20,
    eligibility=NO_TRAINING_SITES,
    selection=Selection("calc", 0.04, "higher_is_good", "worst"),
    labels=Labels("16", "Selling", f"{_REPORTS_BASE_URL}/selling"),
    comparisons=[_LOW_ADHERENCE_COMPARISON],
    keep_flagged="adherence",
    promote="adherence",
)

LOW_ADHERENCE = Job(
    name="checklist",
    source=Source("adherence"),
    inputs={**DATE_PARAMS, **SUPPORT_CODES},
    denominator_limit=100,
    selection=Selection("calc", 0.25, "higher_is_good", "worst"),
    labels=Labels("1", "Checklist", f"{_REPORTS_BASE_URL}/checklist"),
)

SLOW_HANDOVER = Job(
    name="slow handover",
    source=Source("transfer"),
    inputs={**DATE_PARAMS, **SUPPORT},
    denominator_limit=5,
    selection=TOP_QUARTILE,
    labels=Labels("5", "Handover"),
    enrichments=[
        Enrichment("example", Source("longest_transfer", {"date_end": "2026-03-11"}))
    ],
)

LOCK_OVERRIDES = Job(
    name="lock overrides",
    source=Source("override"),
    inputs={**DATE_PARAMS, **MOBILITY},
    denominator_limit=10,
    selection=TOP_QUARTILE,
    labels=Labels("12", "Overrides", f"{_REPORTS_BASE_URL}/overrides"),
)

HOTLINE_SHARE = Job(
    name="hotline share",
    source=Source(
        sql_template=f"{_MODULE_DIR_URI}/hotline_share.sql",
        extra_params={"hotline": "555-0100"},
    ),
    inputs={**DATE_PARAMS, "client": "Quelvo", "hotline": "555-0101"},
    denominator_limit=5,
    selection=TOP_QUARTILE,
)

TRANSFERS_AND_CALLBACKS = Job(
    name="transfers and callbacks",
    source=Source("metric", sql_template=f"{_MODULE_DIR_URI}/programme_metric.sql"),
    inputs={**_PROGRAMME_INPUTS, "metric": "Transfer Rate"},
    denominator_limit=10,
    eligibility=NO_TRAINING_SITES,
    selection=TOP_QUARTILE,
    comparisons=[
        Comparison(
            "callback",
            Source(
                "metric",
                {"metric": "CALLBACK RATE"},
                f"{_MODULE_DIR_URI}/against_cohort_rate.sql",
            ),
            Selection("calc", 0, "lower_is_good", "worst"),
        )
    ],
    keep_flagged="callback",
    enrichments=[
        Enrichment(
            "example",
            Source(
                "longest_transfer", SUPPORT, f"{_MODULE_DIR_URI}/ranked_transfers.sql"
            ),
        )
    ],
)

LONG_WRAP_UP = Job(
    name="long wrap-up",
    source=Source("wrap_share", {"direction": "inbound"}),
    inputs={**DATE_PARAMS, "direction": "outbound"},
    denominator_limit=3600,
    selection=Selection("percentile", 0.9, "lower_is_good", "worst"),
)


def job_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select experts with a mean resolution time of at least 2,000 seconds."""
    return _run_and_publish(SLOW_RESOLUTION, spark, data_dir, output_dir)


def job_percentile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the 20% of experts with the highest cancellation rate."""
    return _run_and_publish(MOST_CANCELLATIONS, spark, data_dir, output_dir)


def job_catch_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select all eligible experts, ranked by resolution time, so each gets a coaching topic."""
    return _run_and_publish(ALL_ELIGIBLE_EXPERTS, spark, data_dir, output_dir)


def job_two_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the cancellation rate of experts with low sentiment and high cancellations."""
    return _run_and_publish(
        LOW_SENTIMENT_AND_CANCELLATIONS, spark, data_dir, output_dir
    )


def job_two_stage_exemplar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply two successive median cutoffs on resolution time and add each member's longest call."""
    return _run_and_publish(TWO_STAGE_SLOW_RESOLUTION, spark, data_dir, output_dir)


def job_single_site(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select one site's top quartile by callback rate, with report and example transfer links."""
    return _run_and_publish(SITE_CALLBACKS, spark, data_dir, output_dir)


def job_high_result_low_adherence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report checklist adherence for low-adherence experts in the top third by sales rate."""
    return _run_and_publish(HIGH_SALES_LOW_ADHERENCE, spark, data_dir, output_dir)


def job_low_result_low_adherence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report checklist adherence for low-adherence experts with a low sales rate."""
    return _run_and_publish(LOW_SALES_LOW_ADHERENCE, spark, data_dir, output_dir)


def job_adherence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select experts with sales checklist adherence of at most 25%."""
    return _run_and_publish(LOW_ADHERENCE, spark, data_dir, output_dir)


def job_transfer_exemplar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the slowest quartile by transfer duration and add each member's longest transfer."""
    return _run_and_publish(SLOW_HANDOVER, spark, data_dir, output_dir)


def job_override_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the top quartile of experts by device lock override rate."""
    return _run_and_publish(LOCK_OVERRIDES, spark, data_dir, output_dir)


def job_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill three weeks of the lock override job, each with its own run date and cohort ID."""
    tables = Warehouse.from_folder(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    results = backfill_job(
        LOCK_OVERRIDES, weekly_run_dates("2026-03-05", 3), tables, folder
    )
    return union_feeds(result.cohort for result in results)


def sql_metric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the top quartile by share of transfers sent to the hotline, using a SQL template."""
    cohort_df = _run_and_publish(HOTLINE_SHARE, spark, data_dir, output_dir)
    return cohort_df.select("expert_id", *MEASURES, "percentile")


def template_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select high-transfer experts at or above the cohort callback rate, using three templates."""
    cohort_df = _run_and_publish(TRANSFERS_AND_CALLBACKS, spark, data_dir, output_dir)
    return cohort_df.select(
        *KPI_COLUMNS,
        "percentile",
        F.col("callback__rate").alias("callback_rate"),
        F.col("callback__cohort_rate").alias("cohort_rate"),
        "recording_link",
        "example_rank",
    )


def custom_metric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register a custom source kind and select the top decile by share of time spent in wrap-up."""
    kinds = SourceKinds().register(
        "wrap_share", wrap_share, required=["direction", *DATE_PARAMS]
    )
    cohort_df = _run_and_publish(LONG_WRAP_UP, spark, data_dir, output_dir, kinds)
    return cohort_df.select("expert_id", *MEASURES, "percentile")


def cohort_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a YAML job that uses every stage to select experts with long holds and slow transfers."""
    job_file = JobFile.load(spark, f"{_MODULE_DIR_URI}/example_jobs.yml")
    return _run_and_publish(job_file.job(0), spark, data_dir, output_dir)


def stage_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every job in the example job file and return its row count after each stage."""
    job_file = JobFile.load(spark, f"{_MODULE_DIR_URI}/example_jobs.yml")
    job_file = replace(job_file, output_dir=resolve_output_folder(spark, output_dir))
    reports = run_job_file(
        job_file, Warehouse.from_folder(spark, data_dir), run_date=RUN_DATE
    )
    return build_summary_df(spark, reports).drop("reason")


def wrap_share(tables: Warehouse, inputs: Inputs) -> DataFrame:
    """Compute each expert's ratio of wrap-up time to handling time for one call direction."""
    scoped_df = scope_filter(
        tables["call_segments"], Scope.from_inputs(inputs, ()), "event_date"
    )
    segments_df = scoped_df.filter(F.col("direction") == inputs["direction"])
    expert_id = canonical_id("answering_id").alias("expert_id")
    return ratio_metric(
        segments_df, [expert_id], null_to_zero("wrap_sec"), handling_seconds()
    )


def _run_and_publish(
    job: Job,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    kinds: SourceKinds | None = None,
) -> DataFrame:
    tables = Warehouse.from_folder(spark, data_dir)
    return run_job(
        job, tables, resolve_output_folder(spark, output_dir), RUN_DATE, kinds=kinds
    ).cohort
