"""Data quality audits of the raw tables, for issues that would silently distort a metric."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortsmith.functions.columns import is_true
from cohortsmith.functions.numeric import indicator, safe_divide
from cohortsmith.functions.temporal import parse_date, utc_date
from cohortsmith.functions.text import normalize_key
from cohortsmith.metrics.events import (
    LOCAL_DAYS,
    SALES_CHECKLIST,
    SHIFTED_DAYS,
    UTC_INSTANTS,
    loaded_since,
    parse_events,
)
from cohortsmith.metrics.overrides import staff_actions
from cohortsmith.operators.aggregates import union_feeds
from cohortsmith.operators.joins import join_effective_dated
from cohortsmith.scope import DateWindow
from cohortsmith.sources.warehouse import Warehouse


def day_boundary_counts(
    events: DataFrame, window: DateWindow, event_name: str = SALES_CHECKLIST.event_name
) -> DataFrame:
    """Count events per feed, grouped by which day boundary rules place them in `window`."""
    matching = parse_events(events).filter(F.col("event_name") == event_name)
    boundaries = {
        "in_local": LOCAL_DAYS,
        "in_instant": UTC_INSTANTS,
        "in_shifted": SHIFTED_DAYS,
    }
    flags = [
        b.admits(F.col("event_time"), window).alias(name)
        for name, b in boundaries.items()
    ]
    flagged = matching.select(
        "feed", *flags, is_true(loaded_since(window)).alias("in_load")
    )
    # Unparseable timestamps count as zero. Filtering them out would parse the column twice.
    counts = flagged.groupBy(*flagged.columns).agg(
        F.count("in_local").alias("event_count")
    )
    return counts.filter(F.col("event_count") > 0)


def event_lateness(events: DataFrame) -> DataFrame:
    """Return the event count and cumulative arrival share per feed and ingestion lag in days."""
    lag = F.datediff(parse_date("load_date"), utc_date("event_time")).alias("lag_days")
    counts = (
        parse_events(events).groupBy("feed", lag).agg(F.count("*").alias("event_count"))
    )
    total = F.sum(F.when(F.col("lag_days").isNotNull(), F.col("event_count")))
    by_feed = Window.partitionBy("feed")
    running = by_feed.orderBy(F.asc_nulls_first("lag_days"))
    return counts.withColumn(
        "arrived_share", safe_divide(total.over(running), total.over(by_feed))
    )


def call_join_coverage(tables: Warehouse) -> DataFrame:
    """Count daily calls with no tag, multiple tags, a recording, a funnel row or an event.

    The four tables are unioned and aggregated by call id to avoid join fan-out and skew.
    """
    call_id = F.col("reservation_id")
    present = F.lit(True)
    unioned = union_feeds(
        [
            tables["call_segments"].select(
                call_id, "event_date", present.alias("segment")
            ),
            tables["call_tags"].select(
                call_id,
                present.alias("tag"),
                F.isnotnull("recording_link").alias("link"),
            ),
            tables["sales_funnel"].select(call_id, present.alias("funnel")),
            parse_events(tables["behaviour_events"]).select(
                F.col("call_id").alias("reservation_id"), present.alias("event")
            ),
        ]
    )
    counts = [
        F.count_if(c).alias(c) for c in ("segment", "tag", "link", "funnel", "event")
    ]
    by_call = unioned.filter(call_id.isNotNull()).groupBy(call_id)
    calls = by_call.agg(F.min("event_date").alias("call_date"), *counts).filter(
        "segment > 0"
    )
    return calls.groupBy("call_date").agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("tag") == 0).alias("untagged"),
        F.count_if(F.col("tag") > 1).alias("multi_tagged"),
        F.count_if(F.col("link") > 0).alias("recorded"),
        F.count_if(F.col("funnel") > 0).alias("with_funnel"),
        F.count_if(F.col("event") > 0).alias("with_events"),
    )


def roster_conflicts(actions: DataFrame, roster: DataFrame) -> DataFrame:
    """Return logins with actions that match no expert or multiple experts in the roster.

    Both sides are pre-aggregated before the join: actions to counts per login and day, and the
    roster to the min and max expert id per validity period. A login is ambiguous if they differ.
    """
    days = (
        staff_actions(actions)
        .groupBy("login", "action_date")
        .agg(F.count("*").alias("actions"))
    )
    periods = roster.groupBy(
        normalize_key("login").alias("login"), "valid_from", "valid_to"
    ).agg(F.min("expert_id").alias("least"), F.max("expert_id").alias("greatest"))
    daily_matches = (
        join_effective_dated(days, periods, "login", "action_date", crowded=True)
        .groupBy("login", "action_date", "actions")
        .agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    )
    action_count = F.col("actions")
    min_expert_id = F.col("least")
    logins = daily_matches.groupBy("login").agg(
        F.sum(action_count).alias("actions"),
        F.sum(action_count * indicator(min_expert_id.isNull())).alias("unresolved"),
        F.sum(action_count * indicator(min_expert_id != F.col("greatest"))).alias(
            "ambiguous"
        ),
    )
    return logins.filter("unresolved > 0 OR ambiguous > 0")
