"""Ingest raw event feeds into a typed table partitioned by date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.temporal import local_date
from cohortsmith.metrics.events import LOCAL_ZONE, parse_events
from cohortsmith.streaming.live_table import build_append_table, process_available_data

EVENT_COLUMNS = (
    "feed",
    "load_date",
    "event_name",
    "behaviour",
    "call_id",
    "event_time",
    "local_date",
)


@dataclass(frozen=True)
class IngestedEvents:
    """Accepted events, and quarantined events with their `payload` and `reject_reason`."""

    accepted: DataFrame
    quarantined: DataFrame


def classify_events(events: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Parse events and add `local_date` and the first matching `reject_reason`, if any."""
    reject_reason = (
        F.when(F.col("payload").isNull() | (F.size("payload") == 0), "no_payload")
        .when(F.col("event_name").isNull(), "no_name")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(F.col("call_id").isNull(), "no_call_id")
    )
    return parse_events(events).withColumns(
        {"local_date": local_date("event_time", zone), "reject_reason": reject_reason}
    )


def ingest_events(
    events: DataFrame, output_dir: str, zone: str = LOCAL_ZONE
) -> IngestedEvents:
    """Incrementally ingest the `events` stream with exactly-once semantics.

    Each payload is parsed once. Output is partitioned by `status` (`accepted` or `quarantined`)
    and then by local date. A checkpoint tracks processed files, so reruns are idempotent and an
    interrupted run resumes. No shuffle is needed: files arrive roughly in date order, so each
    task writes to only a few partitions.
    """
    is_rejected = F.col("reject_reason").isNotNull()
    classified = classify_events(events, zone).select(
        *EVENT_COLUMNS,
        "reject_reason",
        F.when(is_rejected, F.col("payload")).alias("payload"),
        F.when(is_rejected, "quarantined").otherwise("accepted").alias("status"),
    )
    live_table = build_append_table(
        classified, f"{output_dir}/events", partition_by=["status", "local_date"]
    )
    process_available_data(live_table)
    stored = live_table.read()
    return IngestedEvents(
        stored.filter("status = 'accepted'").select(*EVENT_COLUMNS),
        stored.filter("status = 'quarantined'").drop("status"),
    )
