"""Fairness checks and bias adjustments for rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import safe_divide
from cohortsmith.operators.aggregates import ratio_metric, union_feeds
from cohortsmith.operators.joins import lookup_join, null_safe_join
from cohortsmith.sinks.scratch import materialize

# Prevents floating-point error from producing outliers in a group of equal values.
_TOLERANCE = 1e-9
_MIN_GROUP_SIZE = 3


def site_representation(
    ranked: DataFrame, by: Sequence[str], selected: Column
) -> DataFrame:
    """Compare each site's selected row count with that expected from its size, per peer group.

    `z_score` is the difference in standard deviations under random sampling without replacement.
    A large value suggests that the cohort reflects site effects, such as call mix, more than
    expert performance.
    """
    sites = ranked.groupBy(*by, "site").agg(
        F.count("*").alias("ranked"), F.count_if(selected).alias("selected")
    )
    groups = sites.groupBy(*by).agg(
        F.sum("ranked").alias("peers"),
        (F.sum("selected") / F.sum("ranked")).alias("share"),
    )
    size = F.col("ranked")
    peers = F.col("peers")
    share = F.col("share")
    variance = size * share * (1 - share) * safe_divide(peers - size, peers - 1)
    z_score = safe_divide(F.col("selected") - size * share, F.sqrt(variance))
    return null_safe_join(sites, groups, by).select(
        *sites.columns, (size * share).alias("expected"), z_score.alias("z_score")
    )


def find_outliers(
    df: DataFrame, by: Sequence[str], deviations: float = 3.0, max_iterations: int = 20
) -> DataFrame:
    """Return the rows removed by iterative sigma clipping, with their `trim_round` and `side`.

    Each iteration drops values more than `deviations` sample standard deviations from the mean
    of the group's remaining values. These always form an interval, so an iteration stores only
    two bounds per unconverged group and never rewrites the rows. `df` is scanned once per
    iteration, so materialize it first.
    """
    calc = F.col("calc")
    margin = F.stddev_samp(calc) * deviations + _TOLERANCE
    low = F.avg(calc) - margin
    high = F.avg(calc) + margin
    has_outliers = (F.count(calc) >= _MIN_GROUP_SIZE) & (
        (F.min(calc) < low) | (F.max(calc) > high)
    )
    remaining, bounds_dfs = df, []
    for iteration in range(1, max_iterations + 1):
        bounds = remaining.groupBy(*by).agg(
            F.lit(iteration).alias("trim_round"),
            F.greatest(low, F.min(calc)).alias("low"),
            F.least(high, F.max(calc)).alias("high"),
            has_outliers.alias("removes_some"),
        )
        bounds_dfs.append(materialize(bounds.filter("removes_some")))
        if bounds_dfs[-1].isEmpty():
            break
        remaining = null_safe_join(df, bounds_dfs[-1], by).filter(
            "calc BETWEEN low AND high"
        )

    sorted_bounds = F.array_sort(F.collect_list(F.struct("trim_round", "low", "high")))
    history = materialize(
        union_feeds(bounds_dfs).groupBy(*by).agg(sorted_bounds.alias("passes"))
    )
    breach = F.get(F.filter("passes", lambda b: ~calc.between(b["low"], b["high"])), 0)
    side = F.when(calc > breach["high"], "high").otherwise("low")
    outliers = null_safe_join(df, history, by).filter(breach.isNotNull())
    return outliers.withColumns(
        {"trim_round": breach["trim_round"], "side": side}
    ).drop("passes")


def day_adjusted_metric(
    facts: DataFrame, metric: str, iterations: int = 10
) -> DataFrame:
    """Return `metric` per programme and expert, both raw and adjusted for day effects.

    Each daily value is modelled as an expert level plus a day effect, fitted by alternating
    weighted means. Daily values are stored in one array per expert and effects in one map per
    programme, both bounded by the number of dates. Each iteration is then a single scan that
    shuffles only partial sums per day.
    """
    columns = ["expert_id", "client", "metric_date", "numerator", "denominator"]
    filtered = (
        facts.filter(F.lower("metric") == F.lower(F.lit(metric)))
        .select(*columns)
        .dropna()
    )
    daily_totals = ratio_metric(
        filtered, ["expert_id", "client", "metric_date"]
    ).filter("den > 0")
    experts = materialize(
        daily_totals.groupBy("client", "expert_id").agg(
            F.collect_list(F.struct("metric_date", "num", "den")).alias("days"),
            F.sum("num").cast("double").alias("total_num"),
            F.sum("den").alias("total_den"),
        )
    )
    raw_ratio = F.col("total_num") / F.col("total_den")
    expert_levels = experts.withColumn("level", raw_ratio)
    for _ in range(iterations - 1):
        with_effects = lookup_join(
            experts, materialize(_day_effects(expert_levels)), ["client"]
        )
        expert_levels = with_effects.withColumn("level", raw_ratio - _mean_effect())
    return expert_levels.select(
        "client",
        "expert_id",
        F.col("total_den").alias("den"),
        raw_ratio.alias("raw_ratio"),
        F.col("level").alias("adjusted_ratio"),
    )


def _day_effects(expert_levels: DataFrame) -> DataFrame:
    effect = F.sum(F.col("num") - F.col("den") * F.col("level")) / F.sum("den")
    daily_totals = expert_levels.select("client", "level", F.inline("days"))
    effects = daily_totals.groupBy("client", "metric_date").agg(effect.alias("effect"))
    effects_by_date = F.map_from_entries(
        F.collect_list(F.struct("metric_date", "effect"))
    )
    return effects.groupBy("client").agg(effects_by_date.alias("effects"))


def _mean_effect() -> Column:
    def add_weighted_effect(acc: Column, day: Column) -> Column:
        return acc + day["den"] * F.col("effects")[day["metric_date"]]

    return F.aggregate("days", F.lit(0.0), add_weighted_effect) / F.col("total_den")
