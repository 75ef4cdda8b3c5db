"""Threshold tuning for jobs: parameter sweeps and approximate percentile cutoffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.operators.joins import null_safe_join
from cohortsmith.operators.ranking import value_ranks
from cohortsmith.sinks.scratch import materialize

# At this accuracy, a quantile sketch has a rank error of at most 1/2000 of a group's rows.
QUANTILE_ACCURACY = 2000


def sweep_thresholds(
    df: DataFrame,
    by: Sequence[str],
    denominator_limits: Sequence[int],
    quantiles: Sequence[float],
) -> DataFrame:
    """Count the upper-tail rows for each peer group, denominator limit and percentile threshold.

    `ranked` is the group size after applying the limit, and `entry_calc` is the minimum selected
    value. Results come from the ranks of distinct values, avoiding a join back to the input.
    """
    exploded = df.withColumn(
        "denominator_limit", F.explode(F.lit(list(denominator_limits)))
    )
    keys = [*by, "denominator_limit"]
    ranks = value_ranks(
        exploded.filter(F.col("den") >= F.col("denominator_limit")), "calc", keys
    )
    is_selected = F.col("percentile") >= F.col("cut")
    return (
        ranks.withColumn("cut", F.explode(F.lit(list(quantiles))))
        .groupBy(*keys, "cut")
        .agg(
            F.sum("ties").alias("ranked"),
            F.sum(F.when(is_selected, F.col("ties")).otherwise(0)).alias("selected"),
            F.min(F.when(is_selected, F.col("ranked_value"))).alias("entry_calc"),
        )
    )


def approx_cutoffs(
    df: DataFrame, by: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Return the exact `peers` count and approximate `calc` cutoff per peer group and quantile."""
    group_stats = df.groupBy(*by).agg(
        F.count("*").alias("peers"),
        F.percentile_approx("calc", list(quantiles), QUANTILE_ACCURACY).alias("cutoff"),
    )
    pairs = F.arrays_zip(F.lit(list(quantiles)).alias("cut"), "cutoff")
    return group_stats.select(*by, "peers", F.inline(pairs))


def approx_high_tail(df: DataFrame, by: Sequence[str], quantile: float) -> DataFrame:
    """Preview the rows at or above `quantile`, using a sketch instead of an exact ranking."""
    cutoffs = materialize(approx_cutoffs(df, by, [quantile]).select(*by, "cutoff"))
    return null_safe_join(df, cutoffs, by).filter("calc >= cutoff").drop("cutoff")
