"""KPI baselines for comparing experts, and multi-metric expert scorecards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import safe_divide, safe_ratio
from cohortsmith.functions.temporal import iso_date, week_ending
from cohortsmith.metrics.kpi import DEFAULT_DENOMINATOR_LIMIT
from cohortsmith.operators.aggregates import ratio_metric
from cohortsmith.operators.ranking import percentile_rank
from cohortsmith.scope import DateWindow
from cohortsmith.sinks.scratch import materialize

# Maps each column of the standard scorecard to its source metric.
SCORECARD_METRICS = {
    "pace": "resolution time",
    "callbacks": "callback rate",
    "selling": "sales rate",
    "sentiment": "sentiment",
}


def pay_calendar(spark: SparkSession, window: DateWindow) -> DataFrame:
    """Build a date spine for `window` with a string `event_date` and its Friday `week_end`."""
    day = F.date_add(F.lit(window.start), F.col("id").cast("int"))
    days = spark.range(0, (window.end - window.start).days + 1, numPartitions=1)
    return days.select(
        iso_date(day).alias("event_date"), week_ending(day).alias("week_end")
    )


def kpi_rollup(facts: DataFrame, window: DateWindow) -> DataFrame:
    """Roll up each metric by site, by programme and overall, with exact distinct expert counts.

    Facts are pre-aggregated per expert, so the grouping sets only expand the aggregated rows.
    """
    normalized = _filter_and_normalize_facts(facts, window)
    per_expert = ratio_metric(normalized, ["expert_id", "metric", "client", "site"])
    grains = [["metric", "client", "site"], ["metric", "client"], ["metric"]]
    grain = F.when(F.grouping("client") == 1, "all").when(
        F.grouping("site") == 1, "client"
    )
    totals = per_expert.groupingSets(grains, *grains[0]).agg(
        grain.otherwise("site").alias("grain"),
        F.sum("num").alias("num"),
        F.sum("den").alias("den"),
        F.count_distinct("expert_id").alias("experts"),
    )
    calc = safe_ratio("num", "den").alias("calc")
    return totals.select("grain", *grains[0], "num", "den", calc, "experts")


def expert_ratios(
    facts: DataFrame,
    window: DateWindow,
    metrics: Sequence[str] | None = None,
    denominator_limit: int = DEFAULT_DENOMINATOR_LIMIT,
) -> DataFrame:
    """Return the unrounded `ratio` per programme, expert and lower-cased metric, across sites."""
    filtered = _filter_and_normalize_facts(facts, window).filter(
        "expert_id IS NOT NULL AND client IS NOT NULL"
    )
    if metrics is not None:
        filtered = filtered.filter(
            F.col("metric").isin([metric.lower() for metric in metrics])
        )
    keys = ["expert_id", "client", "metric"]
    sums = ratio_metric(filtered, keys).filter(F.col("den") >= denominator_limit)
    return sums.select(*keys, safe_divide("num", "den").alias("ratio")).dropna()


def expert_scorecard(
    facts: DataFrame, window: DateWindow, metrics: Mapping[str, str] = SCORECARD_METRICS
) -> DataFrame:
    """Pivot `metrics` per programme and expert, with in-programme percentiles as `<name>_pct`."""
    ratios = materialize(expert_ratios(facts, window, list(metrics.values())))
    pivot_cols = [
        F.max(F.when(F.col("metric") == metric.lower(), F.col(value_col))).alias(
            name + suffix
        )
        for name, metric in metrics.items()
        for value_col, suffix in (("ratio", ""), ("percentile", "_pct"))
    ]
    ranked = percentile_rank(ratios, "ratio", by=["client", "metric"])
    return ranked.groupBy("client", "expert_id").agg(*pivot_cols)


def metric_correlation(
    facts: DataFrame, window: DateWindow, min_experts: int = 3
) -> DataFrame:
    """Compute the Pearson correlation across experts for each metric pair, per programme.

    Each expert's ratios are collected into an array with one entry per metric. Pairs are exploded
    and partially aggregated within the same task, so the pairs themselves are never shuffled.
    """
    profile = F.array_sort(F.collect_list(F.struct("metric", "ratio"))).alias("profile")
    profiles = expert_ratios(facts, window).groupBy("expert_id", "client").agg(profile)
    exploded = profiles.select(
        "client", "profile", F.posexplode("profile").alias("position", "a")
    )
    remaining_metrics = F.slice("profile", F.col("position") + 2, F.size("profile"))
    a, b = F.col("a.ratio"), F.col("b.ratio")
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        exploded.withColumn("b", F.explode(remaining_metrics))
        .groupBy(
            "client",
            F.col("a.metric").alias("metric_a"),
            F.col("b.metric").alias("metric_b"),
        )
        .agg(
            F.count("*").alias("experts"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .filter(F.col("experts") >= min_experts)
    )


def _filter_and_normalize_facts(facts: DataFrame, window: DateWindow) -> DataFrame:
    filtered = facts.filter(
        window.covers(F.col("metric_date")) & F.col("metric").isNotNull()
    )
    return filtered.withColumn("metric", F.lower("metric"))
