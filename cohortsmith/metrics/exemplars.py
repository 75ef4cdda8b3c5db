"""Recordings of each expert's longest calls and transfers, as examples for coaching.

Recordings are ranked by duration, with ties broken by latest date, latest start and then minimum
link. A call's segments or dials are pruned to those that could rank first before joining to its
tags, which avoids join fan-out for call ids with many of both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortsmith.functions.temporal import epoch_seconds
from cohortsmith.metrics.transfers import TAG_KEYS, client_transfers, scoped_tags
from cohortsmith.operators.aggregates import top_per_entity
from cohortsmith.operators.filters import min_duration_filter
from cohortsmith.operators.joins import lookup_join, restrict_to_cohort
from cohortsmith.operators.windows import WINDOW, bind_window
from cohortsmith.scope import Scope, get_distinct_windows
from cohortsmith.sources.warehouse import Warehouse

DEFAULT_MIN_SECONDS = 90

# Durations are truncated to whole seconds, so only dials this close to the earliest can tie.
_MAX_DIAL_SECOND_RANK = 3

_LINK_COLUMNS = ("reservation_id", *TAG_KEYS, "recording_link")


@dataclass(frozen=True)
class _MemberTags:
    tables: Warehouse
    members: DataFrame

    def load(self, spark: SparkSession) -> DataFrame:
        return restrict_to_cohort(self.tables["call_tags"], self.members)


def restrict_tags_to_members(tables: Warehouse, members: DataFrame) -> Warehouse:
    """Filter the warehouse's `call_tags` to `members`, so that only their recordings are ranked."""
    return tables.bind(call_tags=_MemberTags(tables, members))


def longest_call(
    tables: Warehouse, scope: Scope, min_seconds: int = DEFAULT_MIN_SECONDS
) -> DataFrame:
    """Return `expert_id, recording_link` for each expert's longest segment of at least `min_seconds`."""
    scopes = [scope.requiring("client", "business_unit")]
    return longest_call_by_window(tables, scopes, min_seconds).select(
        "expert_id", "recording_link"
    )


def longest_transfer(
    tables: Warehouse, scope: Scope, min_seconds: int = DEFAULT_MIN_SECONDS
) -> DataFrame:
    """Return `expert_id, recording_link` for each expert's longest transfer (dial to hang-up)."""
    scopes = [scope.requiring("client", "business_unit")]
    longest = longest_transfer_by_window(tables, scopes, min_seconds)
    return longest.select("expert_id", "recording_link")


def longest_call_by_window(
    tables: Warehouse, scopes: Sequence[Scope], min_seconds: int = DEFAULT_MIN_SECONDS
) -> DataFrame:
    segments = bind_window(
        tables["call_segments"], get_distinct_windows(scopes), "event_date"
    )
    links = _filter_recorded_tags(scoped_tags(tables, scopes)).select(*_LINK_COLUMNS)
    calls = lookup_join(
        links, longest_segments(segments, WINDOW, min_seconds), ["reservation_id"]
    )
    return _longest_per_expert(calls, "segstart")


def longest_transfer_by_window(
    tables: Warehouse, scopes: Sequence[Scope], min_seconds: int = DEFAULT_MIN_SECONDS
) -> DataFrame:
    call_keys = ["reservation_id", *WINDOW]
    dials = (
        client_transfers(tables, scopes)
        .groupBy(*call_keys, "outdial_segstart")
        .agg(F.max("event_date").alias("event_date"))
    )
    hang_ups = _filter_recorded_tags(scoped_tags(tables, scopes)).select(
        *_LINK_COLUMNS, "segstop"
    )
    transfers = lookup_join(
        hang_ups, _earliest_dials(dials, call_keys), ["reservation_id"]
    )
    candidates = min_duration_filter(
        transfers, "outdial_segstart", "segstop", min_seconds
    )
    return _longest_per_expert(candidates, "outdial_segstart")


def top_recordings(
    tables: Warehouse, k: int, min_seconds: int = DEFAULT_MIN_SECONDS
) -> DataFrame:
    """Return each expert's `k` longest distinct recordings across all clients and dates."""
    link_keys = ["expert_id", "recording_link"]
    links = _filter_recorded_tags(tables["call_tags"]).select(
        "reservation_id", *link_keys
    )
    calls = longest_segments(tables["call_segments"], (), min_seconds)
    longest_per_link = _keep_longest(
        lookup_join(links, calls, ["reservation_id"]), link_keys
    )
    top_k = top_per_entity(
        longest_per_link, ["expert_id"], recording_sort_order("segstart"), k
    )
    return top_k.select(
        "expert_id", "place", "recording_link", "length_sec", "segstart"
    )


def longest_segments(
    segments: DataFrame, keys: Sequence[str], min_seconds: int
) -> DataFrame:
    """Return `length_sec, event_date, segstart` of the longest segment per call and `keys`."""
    candidates = min_duration_filter(segments, "segstart", "segstop", min_seconds)
    with_call_id = candidates.filter(F.col("reservation_id").isNotNull())
    return _keep_longest(with_call_id, ["reservation_id", *keys])


def min_recording_links(tags: DataFrame) -> DataFrame:
    """Return the minimum non-null recording link per call and expert."""
    grouped_tags = _filter_recorded_tags(tags).groupBy("reservation_id", "expert_id")
    return grouped_tags.agg(F.min("recording_link").alias("recording_link"))


def recording_sort_order(start_col: str) -> list[Column]:
    """Return the sort expressions used to rank recordings."""
    return [
        *map(F.desc_nulls_last, ("length_sec", "event_date", start_col)),
        F.asc("recording_link"),
    ]


def _filter_recorded_tags(tags: DataFrame) -> DataFrame:
    return tags.filter(
        F.col("expert_id").isNotNull() & F.col("recording_link").isNotNull()
    )


def _keep_longest(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    longest = F.max(F.struct("length_sec", "event_date", "segstart")).alias("longest")
    return calls.groupBy(*keys).agg(longest).select(*keys, "longest.*")


def _earliest_dials(dials: DataFrame, call_keys: Sequence[str]) -> DataFrame:
    """Keep the dials in each call's first few distinct seconds; later ones cannot be longest."""
    valid_dials = dials.filter(F.col("outdial_segstart").isNotNull())
    rank = F.dense_rank().over(
        Window.partitionBy(*call_keys).orderBy(epoch_seconds("outdial_segstart"))
    )
    return (
        valid_dials.withColumn("_turn", rank)
        .filter(F.col("_turn") <= _MAX_DIAL_SECOND_RANK)
        .drop("_turn")
    )


def _longest_per_expert(candidates: DataFrame, start_col: str) -> DataFrame:
    keys = [*TAG_KEYS, *WINDOW]
    longest = top_per_entity(candidates, keys, recording_sort_order(start_col))
    return longest.select(*keys, "length_sec", "recording_link")
