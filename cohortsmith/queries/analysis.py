"""Expert and cohort analytics queries for coaches and their managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.analytics import (
    baselines,
    coaching,
    fairness,
    journeys,
    movement,
    sketches,
)
from cohortsmith.metrics.calls import stitch_calls
from cohortsmith.metrics.kpi import KPI_KEYS, PEER_GROUP
from cohortsmith.queries.standard import (
    TOP_QUARTILE,
    NEXT_FORTNIGHT,
    SLOWEST_QUARTILE,
    THIS_WEEK,
    get_eligible_rows,
    resolve_output_folder,
)
from cohortsmith.sinks.tables import write_table
from cohortsmith.sources.warehouse import Warehouse


def expert_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expert's pace, callback, sales and sentiment KPIs, ranked within programme."""
    facts_df = Warehouse.from_folder(spark, data_dir)["metric_facts"]
    return baselines.expert_scorecard(facts_df, THIS_WEEK)


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each metric by site, by programme and overall."""
    return baselines.kpi_rollup(
        Warehouse.from_folder(spark, data_dir)["metric_facts"], THIS_WEEK
    )


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise metric correlations to help choose comparison metrics."""
    facts_df = Warehouse.from_folder(spark, data_dir)["metric_facts"]
    return baselines.metric_correlation(facts_df, THIS_WEEK)


def cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count experts who entered, stayed in or left each programme's slowest quartile per week."""
    members_df = SLOWEST_QUARTILE.members(Warehouse.from_folder(spark, data_dir))
    return movement.cohort_churn(members_df, SLOWEST_QUARTILE.window_ends[1:])


def cohort_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find experts who were in the slowest quartile for at least three consecutive weeks."""
    members_df = SLOWEST_QUARTILE.members(Warehouse.from_folder(spark, data_dir))
    return movement.cohort_streaks(
        members_df, latest_week=SLOWEST_QUARTILE.window_ends[-1]
    )


def cohort_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare resolution time before and after selection for the slowest quartile and the rest."""
    tables = Warehouse.from_folder(spark, data_dir)
    return movement.cohort_before_after(pace_outcomes(tables))


def approx_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the pairwise overlap of weekly cohorts from one stored sketch per week."""
    members_df = SLOWEST_QUARTILE.members(Warehouse.from_folder(spark, data_dir))
    path = f"{resolve_output_folder(spark, output_dir)}/weekly_sketches"
    sketches_df = write_table(sketches.member_sketches(members_df, "window_end"), path)
    return sketches.approx_overlap(sketches_df).toDF(
        "week_a", "week_b", "in_either", "shared"
    )


def behaviour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the checklist behaviours each expert misses most on calls with a sales opportunity."""
    calls_df = stitch_calls(Warehouse.from_folder(spark, data_dir), [THIS_WEEK])
    return coaching.behaviour_gaps(calls_df)


def expert_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls by expert and day, with a rolling seven-day sales conversion rate."""
    calls_df = stitch_calls(Warehouse.from_folder(spark, data_dir), [THIS_WEEK])
    return coaching.expert_day_summary(calls_df)


def contact_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked calls into customer journeys (connected components)."""
    tables = Warehouse.from_folder(spark, data_dir)
    return journeys.contact_journeys(tables["call_segments"], tables["outbound_legs"])


def follow_up_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each follow-up leg to the root call of its chain."""
    tables = Warehouse.from_folder(spark, data_dir)
    return journeys.follow_up_roots(tables["call_segments"], tables["outbound_legs"])


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier experts by iterative trimming, so extreme outliers cannot mask milder ones."""
    df = get_eligible_rows(Warehouse.from_folder(spark, data_dir))
    return fairness.find_outliers(df, PEER_GROUP).select(
        *KPI_KEYS, "calc", "trim_round", "side"
    )


def day_adjusted_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expert's talk time, adjusted for day-level effects."""
    facts_df = Warehouse.from_folder(spark, data_dir)["metric_facts"]
    return fairness.day_adjusted_metric(facts_df, "talk time")


def pace_outcomes(tables: Warehouse) -> DataFrame:
    """Return each ranked expert's resolution time for this week's window and the next two weeks."""
    return movement.expert_outcomes(
        tables, "resolution time", TOP_QUARTILE, THIS_WEEK, NEXT_FORTNIGHT
    )
