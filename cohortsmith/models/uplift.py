"""Estimate the effect of selection for coaching using regression discontinuity.

Experts are selected after two weeks of poor performance, so they would improve even without
coaching. Experts just either side of the cutoff performed equally poorly and differ only in being
selected. The discontinuity in their later change is therefore free of regression to the mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import null_to_zero, safe_divide

# Minimum experts near the cutoff on each side to fit a line and estimate its standard error.
_MIN_ROWS_PER_SIDE = 4


def coaching_uplift(
    outcomes_df: DataFrame,
    cut: float,
    by: Sequence[str] = ("client",),
    bandwidth: float = 0.2,
) -> DataFrame:
    """Estimate the causal effect of selection on the metric for each group of `expert_outcomes`.

    The later change is regressed on the ranking value, separately for the treated (selected) and
    control experts within `bandwidth` of the percentile `cut`. `uplift` is the difference between
    the two fitted lines at the boundary. It is in the metric's units, so a negative uplift means
    a lower value, and it is null if either side has too few experts. `naive_change` is the
    treated mean change minus the control mean change, and `regression_to_mean` is the part of
    that difference not explained by the uplift.
    """
    change = safe_divide("after_num", "after_den") - safe_divide(
        "before_num", "before_den"
    )
    distance = F.abs(F.col("percentile") - cut)
    side_stats = F.struct(
        F.count("*").alias("experts"),
        F.avg(change).alias("mean_change"),
        F.min_by("calc", distance).alias("edge"),
        *_moments(F.when(distance <= bandwidth, F.col("calc")), change),
    )
    side_stats_df = outcomes_df.groupBy(*by, "in_cohort").agg(side_stats.alias("side"))
    pivoted_df = side_stats_df.groupBy(*by).agg(
        F.max(F.when(F.col("in_cohort"), F.col("side"))).alias("inside"),
        F.max(F.when(~F.col("in_cohort"), F.col("side"))).alias("outside"),
    )
    treated = F.col("inside")
    control = F.col("outside")
    boundary = (treated["edge"] + control["edge"]) / 2
    uplift = _fitted(treated, boundary) - _fitted(control, boundary)
    naive_change = treated["mean_change"] - control["mean_change"]
    return pivoted_df.select(
        *by,
        null_to_zero(treated["experts"]).alias("picked"),
        null_to_zero(control["experts"]).alias("others"),
        naive_change.alias("naive_change"),
        (naive_change - uplift).alias("regression_to_mean"),
        uplift.alias("uplift"),
        F.sqrt(_variance(treated, boundary) + _variance(control, boundary)).alias(
            "std_error"
        ),
    )


def _moments(x: Column, y: Column) -> list[Column]:
    """Build the aggregates for a least-squares fit of `y` on `x`, ignoring rows with nulls."""
    n = F.regr_count(y, x)
    sxx = F.regr_sxx(y, x)
    sxy = F.regr_sxy(y, x)
    slope = F.when(n >= _MIN_ROWS_PER_SIDE, F.try_divide(sxy, sxx))
    return [
        n.alias("n"),
        F.regr_avgx(y, x).alias("mean_x"),
        F.regr_avgy(y, x).alias("mean_y"),
        sxx.alias("spread"),
        slope.alias("slope"),
        F.try_divide(F.abs(F.regr_syy(y, x) - slope * sxy), n - 2).alias("noise"),
    ]


def _fitted(fit: Column, x: Column) -> Column:
    return fit["mean_y"] + fit["slope"] * (x - fit["mean_x"])


def _variance(fit: Column, x: Column) -> Column:
    leverage = safe_divide(F.lit(1), fit["n"]) + safe_divide(
        (x - fit["mean_x"]) ** 2, fit["spread"]
    )
    return fit["noise"] * leverage
