"""Tests for calls, events, actions and recordings against hand-computed expected rows.

All test data is synthetic and small enough to verify manually.
"""

from datetime import date, datetime, timedelta

import pytest

from cohortsmith import DateWindow, Scope, Warehouse
from cohortsmith.metrics.adherence import adherence_by_window
from cohortsmith.metrics.calls import CallRules, stitch_calls
from cohortsmith.metrics.events import SALES_CHECKLIST, Checklist, behaviour_flags
from cohortsmith.queries import jobs, steps, warehouse
from cohortsmith.queries.standard import THIS_WEEK
from tests.support import assert_rows_equal, collect_rows
from tests.tangled import write_tables

DAY = date(2026, 3, 5)
NOON = datetime(2026, 3, 5, 12)
EARLIER = NOON - timedelta(hours=1)
LATER = NOON + timedelta(minutes=5)
FULL_YEAR_VALIDITY = {"valid_from": date(2026, 1, 1), "valid_to": date(2026, 12, 31)}


def route(key, **more):
    defaults = {"lang": "English", "business_unit": "Support", "client": "Quelvo"}
    return {
        "routing_key": key,
        **defaults,
        "sales_enabled": "true",
        **FULL_YEAR_VALIDITY,
        **more,
    }


def segment(call_id, expert, talk_seconds, **more):
    defaults = {
        "routing_key": "k",
        "direction": "inbound",
        "disposition": "handled",
        "segstart": NOON,
    }
    call_fields = {
        "reservation_id": call_id,
        "answering_id": expert,
        "talk_sec": talk_seconds,
        "event_date": DAY,
    }
    return {**call_fields, **defaults, **more}


def leg(outbound_id, inbound_id, talk_seconds, **more):
    ids = {
        "outbound_reservation_id": outbound_id,
        "inbound_reservation_id": inbound_id,
        "originating_id": "5",
    }
    defaults = {
        "routing_key": "k",
        "disposition": "handled",
        "event_date": DAY,
        "segstart": NOON,
    }
    return {**ids, "talk_sec": talk_seconds, **defaults, **more}


def sale(call_id, opportunity, offers, sales, **more):
    defaults = {
        "channel": "voice",
        "business_unit": "support",
        "product_group": "Home Cover",
    }
    measures = {"opportunity": opportunity, "offer_count": offers, "sale_count": sales}
    return {
        "reservation_id": call_id,
        "event_date": DAY,
        **defaults,
        **measures,
        **more,
    }


def make_checklist_hit(
    call_id,
    behaviour,
    event_time="2026-03-05T18:00:00Z",
    id_key="reservation_id",
    **more,
):
    payload = {
        "name": "checklist_hit",
        "time": event_time,
        "behaviour": behaviour,
        id_key: call_id,
    }
    return {"feed": "web_a", "load_date": "2026-03-20", "payload": payload, **more}


def tag(call_id, link, expert="7", **more):
    defaults = {"client": "Quelvo", "business_unit": "Support"}
    return {
        "reservation_id": call_id,
        "expert_id": expert,
        "recording_link": link,
        **defaults,
        **more,
    }


@pytest.fixture(scope="module")
def calls(spark, tmp_path_factory):
    mobility_fields = {"client": "Brenzar", "business_unit": "Mobility", "lang": "Es"}
    rows_by_table = {
        "routing_dim": [
            route("k"),
            *[route("twice")] * 2,
            route("open", valid_to=None),
            route(
                "mob",
                **mobility_fields,
                route_type="FL",
                subclient="Retail",
                sales_enabled="TRUE",
            ),
        ],
        "call_segments": [
            segment("A", "007", 100, wrap_sec=20, routing_key="K"),
            segment("A", "8", 30, segstart=LATER),
            segment("B", "7", 28_000),
            segment("C", "7", 28_000),
            segment("D", None, 10, routing_key="twice"),
            segment("D", "9", 10, routing_key="twice", segstart=LATER),
            segment("E", "9", 5),
            segment("F", "9", 5, routing_key="open"),
            segment("G", "9", 5, disposition="abandoned"),
        ],
        "outbound_legs": [
            leg("B1", "B", 800),
            leg("C1", "C", 801),
            leg("E1", "E", 50, disposition="abandoned"),
            leg(
                "E2",
                "E",
                1,
                disposition="canceled",
                abandon_sec=2,
                routing_key="mob",
                segstart=EARLIER,
            ),
            leg("E3", "E", 1_000, disposition="timed_out"),
            leg("E4", "E", 1_000, routing_key="K"),
            leg("Z1", "Z", 50, disposition="abandoned", routing_key="mob"),
        ],
        "call_tags": [tag("A", "b"), tag("A", "a"), *[tag("E2", "e")] * 2],
        "call_transfers": [
            {"reservation_id": call_id, "dialed_number": "1", "event_date": DAY}
            for call_id in ("A", "B", None)
        ],
        "sales_funnel": [
            sale("A", 1, 0, 0),
            sale("A", 0, 2, 3),
            sale("B", 1, 1, 1, channel="chat"),
            sale("E2", 1, None, None),
            sale(None, 1, 1, 1),
        ],
        "behaviour_events": [
            *(
                make_checklist_hit("A", name, id_key="session_id")
                for name in SALES_CHECKLIST.behaviours
            ),
            make_checklist_hit("B", "pitch"),
            make_checklist_hit("B", "pitch", "2026-03-05T12:00:00-06:00", feed="desk"),
            make_checklist_hit("B", "price", "20260305T180001,5Z"),
            make_checklist_hit("B1", "pitch"),
            make_checklist_hit("E", "concern"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("calls"), rows_by_table)


def test_tag_and_fact_joins_do_not_duplicate_rows(spark, calls):
    tagged_df = steps.join_call_tags(spark, calls).select(
        "reservation_id", "tags", "recording_link"
    )
    assert_rows_equal(tagged_df, [("A", 2, "a"), ("B", None, None), (None, None, None)])
    zero_count_rows = [(call_id, 0, 0, 0) for call_id in "CDDEFG"]
    joined_df = steps.attach_call_facts(spark, calls).drop("segstart")
    assert_rows_equal(
        joined_df, [*[("A", 1, 1, 10)] * 2, ("B", 0, 0, 2), *zero_count_rows]
    )


def test_checklist_supports_more_than_64_behaviours(spark, calls):
    padding = [f"step {i}" for i in range(130)]
    checklist = Checklist(("pitch", *padding[:70], "price", *padding[70:]), ("bridge",))
    tables = Warehouse.from_folder(spark, calls)
    stitched_df = stitch_calls(tables, [THIS_WEEK], CallRules(checklist=checklist))
    assert_rows_equal(
        stitched_df.select("reservation_id", "behaviours"), zip("ABDE", [2, 2, 0, 0])
    )
    flags_df = behaviour_flags(tables["behaviour_events"], THIS_WEEK, checklist).filter(
        "call_id = 'A'"
    )
    assert collect_rows(flags_df, "pitch", "step 62", "price", "bridge") == [
        (1, 0, 1, 1)
    ]


def test_multi_window_adherence_matches_single_window_runs(spark, tangled_dir):
    tables = Warehouse.from_folder(spark, tangled_dir)
    scopes = [
        Scope(DateWindow.for_run(day))
        for day in ("2026-03-06", "2026-03-13", "2026-03-20")
    ]
    single_window_rows = [
        row
        for scope in scopes
        for row in collect_rows(adherence_by_window(tables, [scope]))
    ]
    assert_rows_equal(adherence_by_window(tables, scopes), single_window_rows)


def action(interaction_id, line_id, created_by, **more):
    return {
        "interaction_id": interaction_id,
        "line_id": line_id,
        "created_by": created_by,
        "created_at": NOON,
        **more,
    }


def test_actions_resolve_expert_from_staging_with_roster_fallback(spark, tmp_path):
    february_validity = {"valid_from": date(2026, 2, 1), "valid_to": date(2026, 2, 28)}
    rows_by_table = {
        "override_actions": [
            action(1, 1, "ann"),
            action(2, 2, "ann"),
            action(3, None, " ANN ", created_at=datetime(2026, 3, 1, 4, 59)),
            action(4, None, "ann", created_at=datetime(2026, 3, 1, 5)),
            action(5, None, "shared"),
            action(6, 1, " Web "),
            action(7, 1, None),
        ],
        "action_staging": [
            {"line_id": 1, "expert_id": "9", "client": "Quelvo"},
            {"line_id": 2, "segdate": date(2026, 2, 28)},
        ],
        "roster": [
            {"expert_id": "1", "login": "Ann ", **february_validity},
            {"expert_id": "2", "login": "ann", "valid_from": date(2026, 3, 1)},
            *(
                {"expert_id": expert, "login": "shared", **FULL_YEAR_VALIDITY}
                for expert in "34"
            ),
        ],
    }
    resolved_df = warehouse.resolve_entity(spark, write_tables(tmp_path, rows_by_table))
    unknown_client = "Client Unknown"
    assert_rows_equal(
        resolved_df.select("interaction_id", "expert_id", "resolved_by", "client"),
        [
            (1, "9", "staging", "Quelvo"),
            (2, "1", "roster", unknown_client),
            (3, "1", "roster", unknown_client),
            (4, None, "none", unknown_client),
            (5, "3", "roster", unknown_client),
            (5, "4", "roster", unknown_client),
        ],
    )


def test_backfill_assigns_window_and_cohort_id_per_week(spark, tmp_path):
    """The three windows start on 20 February, 27 February and 6 March."""
    created_at_by_line = {1: datetime(2026, 2, 26, 12), 2: datetime(2026, 3, 13, 12)}
    mobility_fields = {"client": "Quelvo", "business_unit": "Mobility"}
    rows_by_table = {
        "override_actions": [
            action(
                interaction_id,
                line_id,
                "x",
                created_at=created_at,
                flagged=1,
                overridden=int(interaction_id < line_id),
            )
            for line_id, created_at in created_at_by_line.items()
            for interaction_id in range(10)
        ],
        "action_staging": [
            {"line_id": line_id, "expert_id": str(line_id), **mobility_fields}
            for line_id in created_at_by_line
        ],
    }
    backfill_df = jobs.job_backfill(spark, write_tables(tmp_path, rows_by_table))
    expected = [("12", "1", 0.1), ("13", "2", 0.2), ("14", "2", 0.2)]
    assert_rows_equal(backfill_df.select("cohort", "expert_id", "calc"), expected)
