"""Queries that join a cohort to comparison metrics and enrichment lookups."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.metrics.kpi import kpi_metric
from cohortsmith.operators import comparison, joins
from cohortsmith.operators.aggregates import MEASURES, union_feeds
from cohortsmith.operators.comparison import prefixed
from cohortsmith.operators.selection import Selection
from cohortsmith.plans.job import Comparison, Enrichment, Job, Source
from cohortsmith.plans.runner import JobPlan
from cohortsmith.queries.jobs import MOST_CANCELLATIONS, SLOW_RESOLUTION
from cohortsmith.queries.standard import SUPPORT, build_programme_scope
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.warehouse import Warehouse

_MEMBER = ("expert_id", "metric", "site")

SLOW_WITH_TWO_COMPARISONS = replace(
    SLOW_RESOLUTION,
    comparisons=[
        Comparison(
            "promoter",
            Source("metric", {"metric": "promoter score"}),
            Selection("percentile", 0.5, "higher_is_good", "worst"),
        ),
        Comparison(
            "callback",
            Source("metric", {"metric": "callback rate"}),
            Selection("calc", 0.15, "lower_is_good", "worst", denominator_limit=10),
        ),
    ],
)

SLOW_BY_HOLD_TIME = replace(
    SLOW_RESOLUTION,
    comparisons=[Comparison("hold", Source("metric", {"metric": "hold time"}))],
    promote="hold",
    keep_original=False,
    enrichments=[
        Enrichment("handover", Source("transfer", SUPPORT), {"calc": "handover_sec"})
    ],
)


def restrict_to_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tagged calls for the experts with the most cancellations."""
    tables = Warehouse.from_folder(spark, data_dir)
    return joins.restrict_to_cohort(
        tables["call_tags"], _cohort(MOST_CANCELLATIONS, tables)
    )


def attach_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the slow-resolution cohort to hold time on expert and site, once per join type."""
    tables = Warehouse.from_folder(spark, data_dir)
    cohort_df = _cohort(SLOW_RESOLUTION, tables).select(
        "expert_id", "site", "metric", "calc"
    )
    hold_time_df = kpi_metric(tables, build_programme_scope("hold time")).drop("client")
    right_df = materialize(joins.restrict_to_cohort(hold_time_df, cohort_df))
    return union_feeds(
        comparison.attach_comparison(
            cohort_df, right_df, "hold", ["expert_id", "site"], how
        ).select(F.lit(how).alias("join_kind"), "*")
        for how in comparison.JOIN_KINDS
    )


def chained_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the slow-resolution cohort on promoter score, then callback rate, keeping all rows."""
    cohort_df = _cohort(
        SLOW_WITH_TWO_COMPARISONS, Warehouse.from_folder(spark, data_dir)
    )
    comparison_cols = [
        prefixed(name, column)
        for name in ("promoter", "callback")
        for column in ("metric", "site", "den", "calc", comparison.FLAG)
    ]
    return cohort_df.select(*_MEMBER, "calc", *comparison_cols)


def flag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged and unflagged rows of `chained_comparisons` for each comparison."""
    flagged_df = chained_comparisons(spark, data_dir)
    return comparison.flag_distribution(flagged_df, ["promoter", "callback"])


def promote_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the slow-resolution cohort's measures with hold time and look up handover time."""
    cohort_df = _cohort(SLOW_BY_HOLD_TIME, Warehouse.from_folder(spark, data_dir))
    enrichment_cols = ("handover_sec", "num__enr", "den__enr")
    return cohort_df.select(
        *_MEMBER, "hold__metric", "hold__site", *MEASURES, *enrichment_cols
    )


def _cohort(job: Job, tables: Warehouse) -> DataFrame:
    return JobPlan(job, tables).compute().cohort
