"""From segments, follow-up legs, tags, sales and events to one record per call.

Every table is reduced to one row per id before it meets another. A call with several tags
counts its time once per tag, as a plain join would have it, but through a multiplier: the pairs
of segments and tags are never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.columns import column, is_true
from cohortsmith.functions.numeric import clamp_to_flag, indicator, null_to_zero
from cohortsmith.functions.text import canonical_id, dimension_code, entity_day_key
from cohortsmith.metrics.events import SALES_CHECKLIST, Checklist, behaviour_hit_masks
from cohortsmith.operators.aggregates import (
    earliest,
    first_touch,
    merge_flags,
    union_feeds,
)
from cohortsmith.operators.filters import Segment, segment_filter
from cohortsmith.operators.joins import (
    join_effective_dated,
    lookup_join,
    null_safe_join,
)
from cohortsmith.operators.windows import WINDOW, bind_window
from cohortsmith.scope import DateWindow
from cohortsmith.sources.warehouse import Warehouse

CALL_KEYS = ("reservation_id", *WINDOW)
FUNNEL_STAGES = ("opportunity", "offer_count", "sale_count")

# What a call takes from its earliest segment or leg, in the order that breaks ties.
_ATTRIBUTION_COLUMNS = ("employee", "client", "business_unit", "lang")


@dataclass(frozen=True)
class CallRules:
    """Which rows make up a sales call. The defaults are the standard sales programme."""

    answered: Segment = Segment(
        allow={
            "direction": ["inbound"],
            "disposition": [
                "handled",
                "consult",
                "conference",
                "transfer",
                "warm_transfer",
                "cold_transfer",
            ],
        }
    )
    dialled: Segment = Segment(deny={"disposition": ["timed_out", "rejected"]})
    routes: Segment = Segment(
        allow={"client": ["Quelvo", "Brenzar"]},
        either=[
            Segment(allow={"business_unit": ["Support"]}),
            Segment(
                allow={"business_unit": ["Mobility"]},
                like={"route_type": "%fl%"},
                unlike={"subclient": "%mex%"},
            ),
        ],
    )
    sales: Segment = Segment(
        allow={
            "channel": ["voice"],
            "business_unit": ["support", "mobility"],
            "product_group": ["Home Cover"],
        }
    )
    given_up: tuple[str, ...] = ("abandoned", "canceled")
    max_call_seconds: int = 8 * 60 * 60
    checklist: Checklist = SALES_CHECKLIST


SALES_CALL_RULES = CallRules()


def handling_seconds() -> Column:
    """Talk time plus wrap-up time, with nulls read as 0."""
    return null_to_zero("talk_sec") + null_to_zero("wrap_sec")


def funnel_rows(
    funnel: DataFrame,
    windows: Sequence[DateWindow],
    rules: CallRules = SALES_CALL_RULES,
) -> DataFrame:
    """The in-scope rows of all sales feeds by window, with null figures read as 0."""
    rows = bind_window(segment_filter(funnel, rules.sales), windows, "event_date")
    return rows.withColumns({stage: null_to_zero(stage) for stage in FUNNEL_STAGES})


def funnel_rollup(
    funnel: DataFrame, window: DateWindow, rules: CallRules = SALES_CALL_RULES
) -> DataFrame:
    """Per call, the greatest opportunity, offer and sale figure that any feed reports."""
    return merge_flags(
        funnel_rows(funnel, [window], rules), ["reservation_id"], FUNNEL_STAGES
    )


def tag_facts(tables: Warehouse) -> DataFrame:
    """Per call id, the number of `tags` and the least `recording_link`.

    Tags carry no date of their call, so one row serves every window.
    """
    tags = tables["call_tags"].filter(F.col("reservation_id").isNotNull())
    least_link = F.min("recording_link").alias("recording_link")
    return tags.groupBy("reservation_id").agg(F.count("*").alias("tags"), least_link)


def join_call_tags(rows: DataFrame, tables: Warehouse) -> DataFrame:
    """Add `tag_facts` to rows with a call id. No row is lost or multiplied."""
    return lookup_join(rows, tag_facts(tables), ["reservation_id"], "left")


def call_facts(
    tables: Warehouse,
    windows: Sequence[DateWindow],
    rules: CallRules = SALES_CALL_RULES,
) -> DataFrame:
    """Per window and call id, its behaviour masks, `opportunity` and `sale`, in one shuffle."""
    heard = behaviour_hit_masks(tables["behaviour_events"], windows, rules.checklist)
    sales = funnel_rows(tables["sales_funnel"], windows, rules).select(
        *CALL_KEYS,
        clamp_to_flag("opportunity").alias("opportunity"),
        clamp_to_flag("sale_count").alias("sale"),
    )
    rows = union_feeds([sales, heard.withColumnRenamed("call_id", "reservation_id")])
    return (
        rows.filter(F.col("reservation_id").isNotNull())
        .groupBy(*CALL_KEYS)
        .agg(*_flag_union_aggregates(rows))
    )


def join_call_facts(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Add `call_facts` to rows with a call id and a window. No row is lost or multiplied."""
    return lookup_join(rows, facts, CALL_KEYS, "left")


def inbound_rollup(
    tables: Warehouse,
    windows: Sequence[DateWindow],
    facts: DataFrame | None = None,
    rules: CallRules = SALES_CALL_RULES,
) -> DataFrame:
    """Per window and call, its answered segments and any `facts`, credited to the first."""
    answered = segment_filter(tables["call_segments"], rules.answered)
    segments = _join_routing_dim(answered, tables, windows, rules, normalize=F.lower)
    calls = first_touch(
        segments.withColumnRenamed("answering_id", "employee"),
        CALL_KEYS,
        "segstart",
        _ATTRIBUTION_COLUMNS,
        also=_call_totals(handling_seconds()),
    )
    if facts is not None:
        calls = calls.join(facts, list(CALL_KEYS), "left")
    return join_call_tags(calls, tables).withColumns(
        {
            "total_sec": F.col("total_sec") * _tag_join_fanout(),
            "recording_link": F.when(
                F.col("segstart").isNotNull(), F.col("recording_link")
            ),
        }
    )


def eligible_legs(
    tables: Warehouse,
    windows: Sequence[DateWindow],
    rules: CallRules = SALES_CALL_RULES,
) -> DataFrame:
    """The follow-up legs that count, once per window and matching route."""
    dialled = segment_filter(tables["outbound_legs"], rules.dialled)
    return _join_routing_dim(dialled, tables, windows, rules, normalize=column)


def outbound_rollup(
    tables: Warehouse,
    windows: Sequence[DateWindow],
    facts: DataFrame | None = None,
    rules: CallRules = SALES_CALL_RULES,
) -> DataFrame:
    """Per window and parent call, its follow-up legs with any `facts` of their own ids.

    A leg that was given up adds its waiting time, and has no time at all if that is unknown.
    """
    legs = eligible_legs(tables, windows, rules).withColumnsRenamed(
        {"outbound_reservation_id": "reservation_id", "originating_id": "employee"}
    )
    if facts is not None:
        legs = join_call_facts(legs, facts)
    under_parent = join_call_tags(legs, tables).withColumn(
        "reservation_id", F.col("inbound_reservation_id")
    )
    waited = F.when(
        F.col("disposition").isin(*rules.given_up), F.col("abandon_sec")
    ).otherwise(0)
    # The link is an aggregate of its own, so that a plan without it does not read the links.
    link = earliest("segstart", [*_ATTRIBUTION_COLUMNS, "recording_link"])[
        "recording_link"
    ]
    totals = [
        F.sum(_tag_join_fanout()).alias("legs"),
        *_call_totals((handling_seconds() + waited) * _tag_join_fanout()),
        *([] if facts is None else _flag_union_aggregates(facts)),
        link.alias("recording_link"),
    ]
    return first_touch(
        under_parent, CALL_KEYS, "segstart", _ATTRIBUTION_COLUMNS, also=totals
    )


def stitch_calls(
    tables: Warehouse,
    windows: Sequence[DateWindow],
    rules: CallRules = SALES_CALL_RULES,
) -> DataFrame:
    """Per window, each answered call merged with its legs, sales outcome and behaviours.

    Whichever part started first decides who gets the call. Calls whose total time is beyond
    belief are dropped. Parts without a call id form one call.
    """
    facts = call_facts(tables, windows, rules)
    inbound = _as_struct(inbound_rollup(tables, windows, facts, rules), "inbound")
    outbound = _as_struct(outbound_rollup(tables, windows, facts, rules), "outbound")
    call, legs = F.col("inbound"), F.col("outbound")
    legs_came_first = legs["segstart"].isNotNull() & ~is_true(
        call["segstart"] <= legs["segstart"]
    )

    def credited(name: str) -> Column:
        return F.when(legs_came_first, legs[name]).otherwise(call[name])

    def merged(name: str) -> Column:
        return null_to_zero(call[name]).bitwiseOR(null_to_zero(legs[name]))

    call_date = F.least(call["call_date"], legs["call_date"])
    calls = null_safe_join(inbound, outbound, CALL_KEYS, "left").select(
        *CALL_KEYS,
        canonical_id(credited("employee")).alias("expert_id"),
        entity_day_key(credited("employee"), call_date).alias("employee_day"),
        call_date.alias("call_date"),
        dimension_code(credited("client")).alias("client_code"),
        dimension_code(credited("business_unit")).alias("unit_code"),
        dimension_code(credited("lang"), 3).alias("lang_code"),
        credited("recording_link").alias("recording_link"),
        null_to_zero(legs["legs"]).alias("legs"),
        (call["total_sec"] + null_to_zero(legs["total_sec"])).alias("total_sec"),
        *(
            merged(name).alias(name)
            for name in ("opportunity", "sale", *rules.checklist.masks)
        ),
    )
    believable = calls.filter(F.col("total_sec") <= rules.max_call_seconds)
    return believable.withColumn("behaviours", rules.checklist.score())


def _join_routing_dim(
    parts: DataFrame,
    tables: Warehouse,
    windows: Sequence[DateWindow],
    rules: CallRules,
    normalize: Callable[[Column], Column],
) -> DataFrame:
    return join_effective_dated(
        bind_window(parts, windows, "event_date"),
        segment_filter(tables["routing_dim"], rules.routes),
        "routing_key",
        "event_date",
        normalize=normalize,
        how="inner",
    )


def _flag_union_aggregates(facts: DataFrame) -> list[Column]:
    """Aggregates that set each flag and mask bit of `facts` if any row sets it."""
    return [
        F.bit_or(name).alias(name) for name in facts.columns if name not in CALL_KEYS
    ]


def _call_totals(seconds: Column) -> list[Column]:
    return [
        F.min("event_date").alias("call_date"),
        F.sum(seconds).alias("total_sec"),
        F.max(indicator(F.col("sales_enabled") == "true")).alias("sales_enabled"),
    ]


def _tag_join_fanout() -> Column:
    """How many rows a left join with the tags would make of one segment or leg."""
    return F.coalesce("tags", F.lit(1))


def _as_struct(part: DataFrame, name: str) -> DataFrame:
    return part.select(
        *CALL_KEYS,
        F.struct(*(c for c in part.columns if c not in CALL_KEYS)).alias(name),
    )
