"""Empirical Bayes shrinkage of small-sample rates, as an alternative to a denominator limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import safe_divide
from cohortsmith.operators.aggregates import ratio_metric
from cohortsmith.operators.joins import lookup_join
from cohortsmith.scope import DateWindow
from cohortsmith.sinks.scratch import materialize

# Lower and upper bounds on the prior's effective sample size.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 1000.0

_POPULATION_KEYS = ("client", "metric")


def shrunk_rates(
    facts_df: DataFrame, window: DateWindow, metrics: Sequence[str]
) -> DataFrame:
    """Shrink each expert's rate toward their programme's mean, more so for smaller samples.

    `metrics` must be proportions. Experts whose sums are not a valid proportion are dropped.
    """
    keys = [*_POPULATION_KEYS, "expert_id"]
    valid_df = (
        facts_df.filter(window.covers(F.col("metric_date")))
        .withColumn("metric", F.lower("metric"))
        .filter(F.col("metric").isin([metric.lower() for metric in metrics]))
        .dropna(subset=[*keys, "numerator", "denominator"])
    )
    totals_df = ratio_metric(valid_df, keys).drop("calc")
    rates_df = materialize(totals_df.filter("den >= 1 AND num BETWEEN 0 AND den"))
    strength = F.col("prior_strength")
    shrunk_rate = (F.col("num") + strength * F.col("prior_mean")) / (
        F.col("den") + strength
    )
    priors_df = materialize(_fit_beta_priors(rates_df))
    return lookup_join(rates_df, priors_df, _POPULATION_KEYS).withColumn(
        "shrunk_rate", shrunk_rate
    )


def _fit_beta_priors(rates_df: DataFrame) -> DataFrame:
    """Fit a beta prior per client and metric by the method of moments.

    The between-expert variance is the observed variance minus the sampling variance.
    """
    total = F.sum("den")
    mean = safe_divide(F.sum("num"), total)
    bernoulli_var = mean * (1.0 - mean)
    sum_of_squares = (
        F.sum(F.col("num") * safe_divide("num", "den")) - total * mean * mean
    )
    between_var = (sum_of_squares - F.count("*") * bernoulli_var) / total
    strength = F.when(
        between_var > 0, F.try_divide(bernoulli_var, between_var) - 1.0
    ).otherwise(STRONGEST_PRIOR)
    clamped_strength = F.least(
        F.greatest(strength, F.lit(WEAKEST_PRIOR)), F.lit(STRONGEST_PRIOR)
    )
    return rates_df.groupBy(*_POPULATION_KEYS).agg(
        mean.alias("prior_mean"), clamped_strength.alias("prior_strength")
    )
