"""Streaming jobs over checklist events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.metrics.adherence import ADHERENCE_KEYS
from cohortsmith.metrics.calls import (
    SALES_CALL_RULES,
    CallRules,
    eligible_legs,
    stitch_calls,
)
from cohortsmith.metrics.events import (
    SALES_CHECKLIST,
    Checklist,
    behaviour_masks,
    filter_checklist_events,
)
from cohortsmith.operators.joins import lookup_join, null_safe_join
from cohortsmith.scope import DateWindow
from cohortsmith.sinks.scratch import materialize
from cohortsmith.sources.parameters import create_empty_like
from cohortsmith.sources.warehouse import Warehouse
from cohortsmith.streaming.live_table import (
    LiveTable,
    build_upsert_table,
    build_deduplicated_ratio_table,
)


def live_checklist_progress(
    events: DataFrame,
    folder: str,
    checklist: Checklist = SALES_CHECKLIST,
    num_salts: int = 256,
) -> LiveTable:
    """Track each call's hit count, first and last hit times, and number of scored behaviours.

    Events are deduplicated across resends and feeds, so each counts as one hit. A first pass
    deduplicates within `num_salts` random salt buckets to avoid skew from a heavily resent event.
    """
    valid_events = filter_checklist_events(events, checklist).filter(
        F.col("event_time").isNotNull()
    )
    salt = F.floor(F.rand() * num_salts).alias("salt")
    salted_events = valid_events.select(
        "call_id", "behaviour", "event_time", salt
    ).dropDuplicates()
    hits = (
        salted_events.drop("salt")
        .dropDuplicates()
        .withColumns(checklist.marks("behaviour"))
    )
    progress = hits.groupBy("call_id").agg(
        F.count("*").alias("hits"),
        F.min("event_time").alias("first_hit"),
        F.max("event_time").alias("last_hit"),
        *checklist.merged(),
    )
    scored_calls = progress.withColumn("behaviours", checklist.score()).drop(
        *checklist.masks
    )
    return build_upsert_table(scored_calls, folder, ["call_id"])


def live_adherence(
    tables: Warehouse,
    window: DateWindow,
    folder: str,
    rules: CallRules = SALES_CALL_RULES,
) -> LiveTable:
    """Update adherence per client, unit and expert as events arrive for known calls.

    `behaviour_events` is bound to a stream and the other tables are static. Calls are stitched
    once with no behaviours; each event's behaviour is then merged into the matching calls.
    """
    events = tables["behaviour_events"]
    checklist = rules.checklist
    tables_without_events = tables.bind(behaviour_events=create_empty_like(events))
    call_keys = ["reservation_id", "opportunity"]
    calls = materialize(
        stitch_calls(tables_without_events, [window], rules).select(
            *ADHERENCE_KEYS, *call_keys
        )
    )
    call_id_mapping = materialize(
        _expand_call_ids(calls, eligible_legs(tables, [window], rules))
    )

    def join_behaviour_masks(batch: DataFrame) -> DataFrame:
        return lookup_join(
            call_id_mapping, behaviour_masks(batch, window, checklist), ["call_id"]
        )

    return build_deduplicated_ratio_table(
        events,
        folder,
        evidence=join_behaviour_masks,
        keys=ADHERENCE_KEYS,
        unit=call_keys,
        merge=dict.fromkeys(checklist.masks, F.bit_or),
        num=checklist.score(),
        den=F.col("opportunity") * len(checklist.scored),
        baseline=lambda: calls.withColumns(checklist.marks(F.lit(None).cast("string"))),
    )


def _expand_call_ids(calls: DataFrame, legs: DataFrame) -> DataFrame:
    """Expand each call to one row per `call_id` its events may use: its own ID and its leg IDs."""
    leg_ids = legs.select(
        F.col("inbound_reservation_id").alias("reservation_id"),
        F.col("outbound_reservation_id").alias("call_id"),
    )
    alternate_ids = leg_ids.filter(
        "call_id IS NOT NULL AND call_id IS DISTINCT FROM reservation_id"
    )
    calls_by_leg = null_safe_join(alternate_ids.distinct(), calls, ["reservation_id"])
    return calls.withColumn("call_id", F.col("reservation_id")).unionByName(
        calls_by_leg
    )
