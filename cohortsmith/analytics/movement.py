"""Cohort membership over time: assignments, churn, streaks and outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import null_to_zero, safe_divide
from cohortsmith.metrics.kpi import (
    DEFAULT_DENOMINATOR_LIMIT,
    kpi_by_window,
    prepare_ranking_rows,
)
from cohortsmith.operators.ranking import percentile_rank
from cohortsmith.operators.selection import Selection
from cohortsmith.operators.windows import is_window
from cohortsmith.scope import WEEK, DateWindow, Scope
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.warehouse import Warehouse

MEMBER_KEYS = ("client", "expert_id")


def weekly_percentiles(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the maximum `percentile` per programme, expert and week, excluding null expert ids."""
    valid_rows = df.filter(F.col("expert_id").isNotNull())
    max_percentile = F.max("percentile").alias("percentile")
    return valid_rows.groupBy(*MEMBER_KEYS, "window_end").agg(
        max_percentile, *aggregates
    )


def coaching_assignment(cohorts: DataFrame) -> DataFrame:
    """Assign each expert the topic of the lowest-numbered job that selected them.

    `job_count` is the number of distinct jobs that selected the expert.
    """
    labels = F.struct("job_no", "cohort", "coaching_override", "recording_link")
    by_expert = cohorts.filter(F.col("expert_id").isNotNull()).groupBy("expert_id")
    job_count = F.size(F.collect_set("job_no")).cast("long")
    assignments = by_expert.agg(
        F.min(labels).alias("first"), job_count.alias("job_count")
    )
    return assignments.select("expert_id", "first.*", "job_count")


def cohort_churn(members: DataFrame, window_ends: Sequence[date]) -> DataFrame:
    """Count experts who entered, stayed or left week over week, per programme and window end."""
    valid_members = members.filter(F.col("expert_id").isNotNull())
    weeks = valid_members.groupBy(*MEMBER_KEYS).agg(
        F.collect_set("window_end").alias("weeks")
    )
    in_current_week = F.array_contains("weeks", F.col("window_end"))
    in_previous_week = F.array_contains("weeks", F.date_sub("window_end", WEEK.days))
    return (
        weeks.withColumn("window_end", F.explode(F.lit(list(window_ends))))
        .groupBy("client", "window_end")
        .agg(
            F.count_if(in_current_week & ~in_previous_week).alias("entered"),
            F.count_if(in_current_week & in_previous_week).alias("stayed"),
            F.count_if(~in_current_week & in_previous_week).alias("departed"),
        )
    )


def cohort_streaks(
    members: DataFrame, latest_week: date, min_weeks: int = 3
) -> DataFrame:
    """Return each expert's streaks of at least `min_weeks` consecutive weeks in the cohort.

    Uses the gaps-and-islands pattern: the date minus the row number in weeks is constant within
    a streak. Each window partition holds only one expert's weeks.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*MEMBER_KEYS).orderBy("window_end")
    )
    return (
        weekly_percentiles(members)
        .withColumn("streak", F.date_sub("window_end", row_number * WEEK.days))
        .groupBy(*MEMBER_KEYS, "streak")
        .agg(
            F.min("window_end").alias("first_week"),
            F.max("window_end").alias("last_week"),
            F.count("*").alias("weeks"),
            F.max("percentile").alias("peak_percentile"),
            (F.max("window_end") == latest_week).alias("ongoing"),
        )
        .filter(F.col("weeks") >= min_weeks)
        .drop("streak")
    )


def expert_outcomes(
    tables: Warehouse,
    metric: str,
    selection: Selection,
    before: DateWindow,
    after: DateWindow,
    denominator_limit: int = DEFAULT_DENOMINATOR_LIMIT,
) -> DataFrame:
    """Return the experts ranked in `before` who meet `denominator_limit` in both periods.

    Each row has the expert's maximum `percentile` and `calc`, an `in_cohort` flag, and
    `before_num`, `before_den`, `after_num` and `after_den` summed across all their sites.
    """
    periods = {"before": before, "after": after}
    kpis = materialize(
        kpi_by_window(tables, [Scope(w, metric=metric) for w in periods.values()])
    )
    eligible = prepare_ranking_rows(kpis.filter(is_window(before)), denominator_limit)
    population = weekly_percentiles(
        percentile_rank(eligible, by=["client"]),
        F.max("calc").alias("calc"),
        F.bool_or(selection.is_selected()).alias("in_cohort"),
    )
    sums = [
        F.sum(null_to_zero(F.when(is_window(window), F.col(measure)))).alias(
            f"{period}_{measure}"
        )
        for period, window in periods.items()
        for measure in ("num", "den")
    ]
    meets_limit = F.least("before_den", "after_den") >= denominator_limit
    period_totals = kpis.groupBy(*MEMBER_KEYS).agg(*sums).filter(meets_limit)
    return population.drop("window_end").join(period_totals, list(MEMBER_KEYS))


def cohort_before_after(outcomes: DataFrame) -> DataFrame:
    """Aggregate `expert_outcomes` into pooled ratios for members and non-members, per programme."""
    ratios = [
        safe_divide(F.sum(f"{period}_num"), F.sum(f"{period}_den")).alias(
            f"{period}_ratio"
        )
        for period in ("before", "after")
    ]
    return outcomes.groupBy("client", "in_cohort").agg(
        F.count("*").alias("experts"), *ratios
    )
