"""Queries that fit models on this week's data. Model artifacts are saved under `output_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.analytics.baselines import SCORECARD_METRICS, expert_scorecard
from cohortsmith.models import (
    course,
    entry_risk,
    propensity,
    segments,
    shrinkage,
    talk_time,
    uplift,
)
from cohortsmith.operators.aggregates import union_feeds
from cohortsmith.queries.analysis import pace_outcomes
from cohortsmith.queries.standard import (
    TOP_QUARTILE,
    SLOWEST_QUARTILE,
    THIS_WEEK,
    resolve_output_folder,
)
from cohortsmith.scope import DateWindow
from cohortsmith.sources.warehouse import Warehouse


def sale_propensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the sale probability of each opportunity from the behaviours observed on the call."""
    predictions = propensity.sale_propensity(
        Warehouse.from_folder(spark, data_dir),
        THIS_WEEK,
        train_until=date(2026, 3, 8),
        model_path=f"{resolve_output_folder(spark, output_dir)}/sale_model",
    )
    return predictions.scored.select("reservation_id", "fold", "sold", "probability")


def cohort_entry_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each expert's risk of being in the slowest quartile two weeks later."""
    predictions = entry_risk.cohort_entry_risk(
        Warehouse.from_folder(spark, data_dir),
        SLOWEST_QUARTILE,
        train_week=THIS_WEEK.end - entry_risk.HORIZON,
        test_week=THIS_WEEK.end,
        model_path=f"{resolve_output_folder(spark, output_dir)}/entry_model",
    )
    return predictions.scored.drop("earlier_percentile")


def expected_talk_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each expert's log talk time with the value predicted from routing key and hour."""
    calls_df = Warehouse.from_folder(spark, data_dir)["call_segments"]
    return talk_time.expected_talk_time(
        calls_df, f"{resolve_output_folder(spark, output_dir)}/talk_effects"
    )


def expert_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster experts into five coaching segments by their scorecard percentile ranks."""
    rank_cols = [f"{name}_pct" for name in SCORECARD_METRICS]
    scorecard_df = expert_scorecard(
        Warehouse.from_folder(spark, data_dir)["metric_facts"], THIS_WEEK
    )
    centroids_path = f"{resolve_output_folder(spark, output_dir)}/segment_centres"
    return segments.segment_experts(
        scorecard_df.select("client", "expert_id", *rank_cols),
        rank_cols,
        centroids_path,
    )


def shrunk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink small-sample callback, cancellation and sales rates toward the programme mean."""
    facts_df = Warehouse.from_folder(spark, data_dir)["metric_facts"]
    rate_metrics = ("callback rate", "cancellation rate", "sales rate")
    return shrinkage.shrunk_rates(facts_df, THIS_WEEK, rate_metrics)


def coaching_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the causal effect of selection for coaching on resolution time, per programme."""
    outcomes_df = pace_outcomes(Warehouse.from_folder(spark, data_dir))
    return uplift.coaching_uplift(outcomes_df, TOP_QUARTILE.cut)


def course_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of Pace course attendance on each metric over the following two weeks."""
    tables = Warehouse.from_folder(spark, data_dir)
    course_window = DateWindow(date(2026, 3, 28), date(2026, 4, 3))
    attendees_df = course.attendees(tables["coaching_sessions"], "Pace", course_window)
    facts_df = union_feeds([tables["metric_facts"], tables["followup_facts"]])
    return course.course_effect(facts_df, attendees_df, course_window)
