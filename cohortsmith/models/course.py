"""Estimate the effect of attending a course using analysis of covariance (ANCOVA).

Team leaders enrol experts with poor recent results, who would improve anyway through regression
to the mean. The model therefore controls for results in the fortnight before the course and in
the weeks before that. It assumes that there are no other confounders.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import indicator, safe_divide
from cohortsmith.functions.text import normalize_key
from cohortsmith.operators.joins import lookup_join
from cohortsmith.scope import DateWindow

_CONTROLS = ("earlier", "recent")
_Z_95 = 1.96


def attendees(sessions: DataFrame, topic: str, window: DateWindow) -> DataFrame:
    """Return each `expert_id` with a session held in `window` whose normalized topic is `topic`."""
    is_attended = (normalize_key("status") == "held") & (
        normalize_key("topic") == topic.lower()
    )
    return (
        sessions.filter(is_attended & window.covers(F.col("session_date")))
        .select("expert_id")
        .distinct()
    )


def course_effect(
    facts: DataFrame,
    attendee_ids: DataFrame,
    window: DateWindow,
    days: int = 14,
    history_days: int = 56,
) -> DataFrame:
    """Estimate the relative effect per metric of a course held in `window`, over the next `days`.

    An `effect` of -0.05 is a 5% decrease, and `low` and `high` are its 95% confidence interval.
    `naive_effect` is the unadjusted difference-in-differences against the `days` before the
    course. An expert contributes one observation for each programme in which they have a positive
    value in all three periods. Estimates are null when the sample is too small.
    """
    day = timedelta(days=1)
    periods = {
        "earlier": DateWindow(
            window.start - history_days * day, window.start - (days + 1) * day
        ),
        "recent": DateWindow(window.start - days * day, window.start - day),
        "later": DateWindow(window.end + day, window.end + days * day),
    }
    is_in_range = DateWindow.spanning(periods.values()).covers(F.col("metric_date"))
    log_ratios = (
        facts.filter(
            is_in_range
            & F.col("numerator").isNotNull()
            & F.col("denominator").isNotNull()
        )
        .groupBy("expert_id", "client", normalize_key("metric").alias("metric"))
        .agg(*(_log_ratio(period).alias(name) for name, period in periods.items()))
        .dropna()
    )
    is_attendee = F.col("went") == 1
    change = F.col("later") - F.col("recent")
    variables = [*_CONTROLS, "went", "later"]
    moments = (
        lookup_join(
            log_ratios, attendee_ids.withColumn("went", F.lit(1)), ["expert_id"], "left"
        )
        .withColumn("went", indicator(is_attendee))
        .groupBy("metric")
        .agg(
            F.count_if(is_attendee).alias("attended"),
            F.count_if(~is_attendee).alias("others"),
            (
                F.avg(F.when(is_attendee, change)) - F.avg(F.when(~is_attendee, change))
            ).alias("naive"),
            *(
                F.covar_pop(a, b).alias(f"{a}_{b}")
                for a, b in combinations_with_replacement(variables, 2)
            ),
        )
    )
    for next_index, control in enumerate(_CONTROLS, start=1):
        moments = _partial_out(moments, control, variables[next_index:])

    effect = safe_divide("went_later", "went_went")
    degrees_of_freedom = F.col("attended") + F.col("others") - len(variables)
    residual_variance = F.abs(F.col("later_later") - effect * F.col("went_later"))
    margin = _Z_95 * F.sqrt(
        safe_divide(residual_variance, F.col("went_went") * degrees_of_freedom)
    )
    estimates = {"effect": effect, "low": effect - margin, "high": effect + margin}
    return moments.select(
        "metric",
        "attended",
        "others",
        F.expm1("naive").alias("naive_effect"),
        *(
            F.when(degrees_of_freedom > 0, F.expm1(value)).alias(name)
            for name, value in estimates.items()
        ),
    )


def _log_ratio(period: DateWindow) -> Column:
    is_in_period = period.covers(F.col("metric_date"))
    return F.log(
        safe_divide(
            *(
                F.sum(F.when(is_in_period, F.col(c)))
                for c in ("numerator", "denominator")
            )
        )
    )


def _partial_out(moments: DataFrame, control: str, variables: list[str]) -> DataFrame:
    """Replace each covariance among `variables` with its partial covariance given `control`."""

    def partial_covariance(a: str, b: str) -> Column:
        covariance_product = F.col(f"{control}_{a}") * F.col(f"{control}_{b}")
        return F.col(f"{a}_{b}") - safe_divide(
            covariance_product, f"{control}_{control}"
        )

    pairs = combinations_with_replacement(variables, 2)
    return moments.withColumns({f"{a}_{b}": partial_covariance(a, b) for a, b in pairs})
