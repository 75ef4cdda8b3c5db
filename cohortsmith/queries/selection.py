"""Ranking, eligibility and selection queries across all programmes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.analytics import fairness, tuning
from cohortsmith.metrics.kpi import (
    KPI_KEYS,
    PEER_GROUP,
    kpi_by_window,
    kpi_metric,
    prepare_ranking_rows,
)
from cohortsmith.operators import filters, ranking
from cohortsmith.operators.selection import Selection, cohort_order, select_cohort
from cohortsmith.queries.standard import (
    TOP_QUARTILE,
    KPI_COLUMNS,
    THIS_WEEK,
    get_eligible_rows,
    build_programme_scope,
    get_ranked_rows,
)
from cohortsmith.scope import Scope
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.warehouse import Warehouse

TALK_TIME_RULES = filters.Eligibility(
    exclude=["trn", "ZÜRN", "."],
    exclude_patterns=["^corv|dal$"],
    rules=[
        ("metric", "==", "Talk Time"),
        ("site", "!=", "remote"),
        ("den", ">", 0),
        ("num", ">=", 2000),
        ("calc", "<", 900),
        ("den", "<=", 400),
    ],
)


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each eligible expert's exact percentile rank per programme and metric."""
    return get_ranked_rows(Warehouse.from_folder(spark, data_dir)).drop("metric_key")


def select_both_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top and bottom deciles per programme and metric."""
    eligible_df = get_eligible_rows(Warehouse.from_folder(spark, data_dir))
    return select_cohort(eligible_df, Selection(cut=0.9, side="both"), PEER_GROUP).drop(
        "metric_key"
    )


def eligibility_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter talk time rows using site exclusions and column rules."""
    tables = Warehouse.from_folder(spark, data_dir)
    kpi_df = kpi_by_window(tables, [Scope(THIS_WEEK, metric="talk time")]).select(
        *KPI_COLUMNS
    )
    return filters.eligibility_filter(
        kpi_df.filter(F.col("client").isNotNull()), TALK_TIME_RULES
    )


def order_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default selection to sales rate and number the rows, most extreme first."""
    kpi_df = kpi_metric(
        Warehouse.from_folder(spark, data_dir), build_programme_scope("sales rate")
    )
    selection = Selection()
    cohort_df = select_cohort(materialize(kpi_df), selection)
    numbered_df = ranking.number_rows(
        cohort_df, cohort_order(selection.sort_value(), KPI_KEYS)
    )
    return numbered_df.select("sort_pos", *cohort_df.columns)


def site_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each site's top quartile by callback rate, without needing one job per site."""
    eligible_df = get_eligible_rows(
        Warehouse.from_folder(spark, data_dir), ["callback rate"]
    )
    with_site_df = eligible_df.filter(F.col("site").isNotNull()).select(*KPI_COLUMNS)
    ranked_df = ranking.percentile_rank(
        with_site_df, by=["client", "site"], peers="peers"
    )
    return ranked_df.filter(TOP_QUARTILE.is_selected())


def site_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each site's representation in each metric's top quartile, relative to its size."""
    ranked_df = get_ranked_rows(Warehouse.from_folder(spark, data_dir))
    site_stats_df = fairness.site_representation(
        ranked_df, PEER_GROUP, TOP_QUARTILE.is_selected()
    )
    return site_stats_df.withColumnRenamed("metric_key", "metric")


def limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort size and lowest selected value per minimum denominator and percentile cutoff."""
    min_denominators = (1, 10, 50, 100)
    cutoffs = (0.5, 0.66, 0.75, 0.8, 0.9, 0.95)
    tables = Warehouse.from_folder(spark, data_dir)
    eligible_df = prepare_ranking_rows(
        kpi_by_window(tables, [Scope(THIS_WEEK)]),
        denominator_limit=min(min_denominators),
    )
    sweep_df = tuning.sweep_thresholds(
        eligible_df, PEER_GROUP, min_denominators, cutoffs
    )
    return sweep_df.withColumnRenamed("metric_key", "metric")


def approx_percentile_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate metric values at common percentiles to help choose absolute thresholds."""
    eligible_df = get_eligible_rows(Warehouse.from_folder(spark, data_dir))
    cutoffs_df = tuning.approx_cutoffs(
        eligible_df, PEER_GROUP, (0.2, 0.5, 0.66, 0.75, 0.8, 0.95)
    )
    return cutoffs_df.select(
        "client", F.col("metric_key").alias("metric"), "cut", "peers", "cutoff"
    )


def approx_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each metric's approximate top quartile without computing exact ranks."""
    eligible_df = get_eligible_rows(Warehouse.from_folder(spark, data_dir))
    return tuning.approx_high_tail(eligible_df, PEER_GROUP, 0.75).select(*KPI_COLUMNS)
