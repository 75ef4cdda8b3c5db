"""Streaming jobs over metric facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import InvalidJobError
from cohortsmith.functions.temporal import week_ending
from cohortsmith.metrics.kpi import (
    KPI_KEYS,
    NO_TRAINING_SITES,
    DEFAULT_DENOMINATOR_LIMIT,
)
from cohortsmith.operators.aggregates import ratio_metric
from cohortsmith.operators.filters import Eligibility, is_valid, scope_filter
from cohortsmith.operators.selection import Selection
from cohortsmith.scope import LOOKBACK_DAYS, WEEK, Scope
from cohortsmith.streaming.live_table import LiveTable, build_upsert_table


def live_kpi_windows(facts: DataFrame, metric: str, folder: str) -> LiveTable:
    """Aggregate `metric` per expert and weekly window. A fact counts in every window covering it."""
    metric_date = F.col("metric_date")
    metric_facts = facts.filter(
        (F.lower("metric") == F.lower(F.lit(metric))) & metric_date.isNotNull()
    )
    window_ends = [
        F.date_add(week_ending(metric_date), n)
        for n in range(0, LOOKBACK_DAYS + 1, WEEK.days)
    ]
    windowed_facts = metric_facts.withColumn(
        "window_end", F.explode(F.array(*window_ends))
    )
    in_window_facts = windowed_facts.filter(
        F.datediff("window_end", metric_date) <= LOOKBACK_DAYS
    )
    keys = ["window_end", *KPI_KEYS]
    return build_upsert_table(
        ratio_metric(in_window_facts, keys), folder, keys, split_by="window_end"
    )


def live_threshold_cohort(
    facts: DataFrame,
    scope: Scope,
    selection: Selection,
    folder: str,
    denominator_limit: int = DEFAULT_DENOMINATOR_LIMIT,
    eligibility: Eligibility = NO_TRAINING_SITES,
) -> LiveTable:
    """Track the experts past an absolute threshold, updating membership as their totals change."""
    if selection.ranks:
        raise InvalidJobError(
            "a live cohort needs an absolute limit: any fact can move every rank"
        )
    scoped_facts = scope_filter(facts, scope.requiring("metric"), "metric_date")
    kpis = ratio_metric(scoped_facts.filter(F.col("client").isNotNull()), KPI_KEYS)
    is_eligible = is_valid(kpis, denominator_limit) & eligibility.condition(kpis)
    in_cohort = is_eligible & selection.is_measured() & selection.is_selected()
    return build_upsert_table(kpis, folder, KPI_KEYS, keep=in_cohort)
