"""Data quality checks and profiling queries for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.analytics import audits, sketches
from cohortsmith.metrics.events import parse_events
from cohortsmith.operators.aggregates import union_feeds
from cohortsmith.queries.standard import THIS_WEEK
from cohortsmith.sources.warehouse import Warehouse


def event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the checklist events in this week's window under each day boundary definition."""
    events_df = Warehouse.from_folder(spark, data_dir)["behaviour_events"]
    return audits.day_boundary_counts(events_df, THIS_WEEK)


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's arrival lag in days to show when a week's data is complete."""
    return audits.event_lateness(
        Warehouse.from_folder(spark, data_dir)["behaviour_events"]
    )


def call_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls per day that a join to tags, sales or events would drop or duplicate."""
    return audits.call_join_coverage(Warehouse.from_folder(spark, data_dir))


def roster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins with actions that match no expert or multiple experts in the roster."""
    tables = Warehouse.from_folder(spark, data_dir)
    return audits.roster_conflicts(tables["override_actions"], tables["roster"])


def approx_daily_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each event feed's distinct call count, per load date and overall."""
    return sketches.approx_daily_calls(
        Warehouse.from_folder(spark, data_dir)["behaviour_events"]
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate call duration quantiles per routing key to help choose exemplar call lengths."""
    segments_df = Warehouse.from_folder(spark, data_dir)["call_segments"]
    return sketches.approx_duration_quantiles(segments_df)


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed keys (pooled accounts, stuck sessions) with at least 1% of a table's rows."""
    tables = Warehouse.from_folder(spark, data_dir)
    sources = {
        "metric_facts": (tables["metric_facts"], "expert_id"),
        "call_tags": (tables["call_tags"], "expert_id"),
        "behaviour_events": (parse_events(tables["behaviour_events"]), "call_id"),
    }
    return union_feeds(
        sketches.heavy_keys(df, F.col(key)).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name, (df, key) in sources.items()
    )
