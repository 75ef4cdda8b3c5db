"""DuckDB reference SQL for metrics and call records, using explicit row-level joins.

Each builder takes a query returning `window_start, window_end` and computes results per window.
"""

from cohortsmith.queries.standard_sql import (
    BEHAVIOURS,
    ONE_WINDOW,
    SCORED_BEHAVIOURS,
    TYPED_EVENTS,
    calc,
    build_canonical_id_sql,
    build_programme_kpi_sql,
    build_ratio_sql,
    build_duration_sql,
)

_WINDOW = "window_start, window_end"
_IN_WINDOW = "BETWEEN window_start AND window_end"
_ATTRIBUTION_COLUMNS = ("employee", "client", "business_unit", "lang", "recording_link")

SALES_ROWS = """
SELECT * FROM sales_funnel
WHERE channel = 'voice' AND business_unit IN ('support', 'mobility')
    AND product_group = 'Home Cover'"""

SALES_ROUTES = """
SELECT * FROM routing_dim
WHERE client IN ('Quelvo', 'Brenzar')
    AND (business_unit = 'Support'
        OR business_unit = 'Mobility' AND contains(lower(route_type), 'fl')
            AND NOT contains(lower(subclient), 'mex'))"""

RESOLVED_ACTIONS = """
SELECT a.interaction_id, a.line_id, a.action_date, coalesce(s.expert_id, r.expert_id) AS expert_id,
    CASE WHEN s.expert_id IS NOT NULL THEN 'staging'
        WHEN r.expert_id IS NOT NULL THEN 'roster' ELSE 'none' END AS resolved_by,
    coalesce(s.client, 'Client Unknown') AS client,
    coalesce(s.business_unit, 'Business Unit Unknown') AS business_unit, a.overridden, a.flagged
FROM (SELECT *, (created_at - INTERVAL 5 HOUR)::DATE AS action_date
      FROM override_actions WHERE trim(created_by, ' ') <> 'Web') a
LEFT JOIN action_staging s ON a.line_id = s.line_id
LEFT JOIN roster r ON lower(trim(r.login, ' ')) = lower(trim(a.created_by, ' '))
    AND coalesce(s.segdate, a.action_date) BETWEEN r.valid_from AND r.valid_to"""

TAGGED_TRANSFERS = f"""
SELECT t.*, x.event_date, x.dialed_number, x.outdial_segstart AS started,
    {build_duration_sql("x.outdial_segstart", "t.segstop")} AS length_sec
FROM call_transfers x JOIN call_tags t ON x.reservation_id = t.reservation_id
WHERE x.outdial_type = 'client' AND x.disposition = 'transfer'"""

TAGGED_SEGMENTS = f"""
SELECT t.*, s.event_date, s.segstart AS started,
    {build_duration_sql("s.segstart", "s.segstop")} AS length_sec
FROM call_segments s JOIN call_tags t ON s.reservation_id = t.reservation_id"""

LONGEST_FIRST = (
    "length_sec DESC, event_date DESC NULLS LAST, started DESC, recording_link"
)
HAS_EXPERT_AND_RECORDING = "expert_id IS NOT NULL AND recording_link IS NOT NULL"


def build_behaviour_flags_sql(windows_sql: str) -> str:
    flag_exprs = ", ".join(
        f"max(if(behaviour = '{name}', 1, 0)) AS {name}" for name in BEHAVIOURS
    )
    return f"""
SELECT {_WINDOW}, call_id, {flag_exprs}
FROM ({TYPED_EVENTS}) JOIN ({windows_sql}) ON load_date >= window_start::VARCHAR
WHERE event_name = 'checklist_hit' AND call_id IS NOT NULL
    AND if(feed = 'desk', local_date {_IN_WINDOW},
        event_time BETWEEN window_start::TIMESTAMP AND (window_end + 1)::TIMESTAMP)
GROUP BY ALL"""


def build_funnel_rollup_sql(windows_sql: str) -> str:
    return f"""
SELECT {_WINDOW}, reservation_id, max(coalesce(opportunity, 0)) AS opportunity,
    max(coalesce(offer_count, 0)) AS offer_count, max(coalesce(sale_count, 0)) AS sale_count
FROM ({SALES_ROWS}) JOIN ({windows_sql}) ON event_date {_IN_WINDOW}
GROUP BY ALL"""


def build_answered_segments_sql(windows_sql: str) -> str:
    return f"""
SELECT s.*, {_WINDOW}, r.client, r.business_unit, r.lang, r.sales_enabled
FROM call_segments s
JOIN ({windows_sql}) ON s.event_date {_IN_WINDOW}
JOIN ({SALES_ROUTES}) r ON lower(s.routing_key) = lower(r.routing_key)
    AND s.event_date BETWEEN r.valid_from AND r.valid_to
WHERE s.direction = 'inbound' AND s.disposition IN
    ('handled', 'consult', 'conference', 'transfer', 'warm_transfer', 'cold_transfer')"""


def build_eligible_legs_sql(windows_sql: str) -> str:
    return f"""
SELECT l.*, {_WINDOW}, r.client, r.business_unit, r.lang, r.sales_enabled
FROM outbound_legs l
JOIN ({windows_sql}) ON l.event_date {_IN_WINDOW}
JOIN ({SALES_ROUTES}) r ON l.routing_key = r.routing_key
    AND l.event_date BETWEEN r.valid_from AND r.valid_to
WHERE l.disposition NOT IN ('timed_out', 'rejected')"""


def _build_call_rollup_sql(segments_sql: str) -> str:
    order_by = ", ".join(
        f"{name} NULLS LAST" for name in ("segstart", *_ATTRIBUTION_COLUMNS)
    )
    attribution_exprs = ", ".join(
        f"first({name} ORDER BY {order_by}) FILTER (segstart IS NOT NULL) AS {name}"
        for name in _ATTRIBUTION_COLUMNS
    )
    return f"""
SELECT {_WINDOW}, call AS reservation_id, count(*) AS legs, min(segstart) AS segstart,
    min(event_date) AS call_date, sum(seconds)::BIGINT AS total_sec,
    max(if(sales_enabled = 'true', 1, 0)) AS sales_enabled, {attribution_exprs}
FROM ({segments_sql}) GROUP BY {_WINDOW}, call"""


def build_inbound_rollup_sql(windows_sql: str) -> str:
    return _build_call_rollup_sql(f"""
SELECT s.*, s.reservation_id AS call, s.answering_id AS employee, t.recording_link,
    coalesce(talk_sec, 0) + coalesce(wrap_sec, 0) AS seconds
FROM ({build_answered_segments_sql(windows_sql)}) s
LEFT JOIN call_tags t ON s.reservation_id = t.reservation_id""")


def build_outbound_rollup_sql(windows_sql: str) -> str:
    return _build_call_rollup_sql(f"""
SELECT l.*, l.inbound_reservation_id AS call, l.originating_id AS employee, t.recording_link,
    coalesce(talk_sec, 0) + coalesce(wrap_sec, 0)
        + if(disposition IN ('abandoned', 'canceled'), abandon_sec, 0) AS seconds
FROM ({build_eligible_legs_sql(windows_sql)}) l
LEFT JOIN call_tags t ON l.outbound_reservation_id = t.reservation_id""")


def build_call_records_sql(windows_sql: str) -> str:
    """Build SQL for call records, with a 0/1 flag column appended for each scored behaviour."""
    outbound_starts_first = "o.segstart < coalesce(i.segstart, 'infinity')"
    attribution_exprs = ", ".join(
        f"if({outbound_starts_first}, o.{name}, i.{name}) AS {name}"
        for name in _ATTRIBUTION_COLUMNS
    )
    flag_exprs = ", ".join(
        f"max(coalesce({name}, 0)) AS {name}" for name in SCORED_BEHAVIOURS
    )

    def build_join_condition(left: str, right: str) -> str:
        return f"""{left}.window_start = {right}.window_start AND {left}.window_end = {right}.window_end
            AND {left}.reservation_id IS NOT DISTINCT FROM {right}.reservation_id"""

    return f"""
WITH calls AS (
    SELECT i.window_start, i.window_end, i.reservation_id, {attribution_exprs},
        least(i.call_date, o.call_date) AS call_date, coalesce(o.legs, 0) AS legs,
        i.total_sec + coalesce(o.total_sec, 0) AS total_sec
    FROM ({build_inbound_rollup_sql(windows_sql)}) i LEFT JOIN ({build_outbound_rollup_sql(windows_sql)}) o ON {build_join_condition("i", "o")}),
ids AS (
    SELECT {_WINDOW}, reservation_id, reservation_id AS call_id FROM calls
    UNION ALL
    SELECT {_WINDOW}, inbound_reservation_id, outbound_reservation_id FROM ({build_eligible_legs_sql(windows_sql)})),
sales AS (SELECT * RENAME (reservation_id AS call_id) FROM ({build_funnel_rollup_sql(windows_sql)})),
outcomes AS (
    SELECT {_WINDOW}, reservation_id, max(if(opportunity > 0, 1, 0)) AS opportunity,
        max(if(sale_count > 0, 1, 0)) AS sale, {flag_exprs}
    FROM ids
    LEFT JOIN sales USING ({_WINDOW}, call_id)
    LEFT JOIN ({build_behaviour_flags_sql(windows_sql)}) USING ({_WINDOW}, call_id)
    GROUP BY {_WINDOW}, reservation_id)
SELECT c.window_start, c.window_end, c.reservation_id, {build_canonical_id_sql("employee")} AS expert_id,
    employee || '-' || call_date::VARCHAR AS employee_day, call_date,
    left(client, 1) AS client_code, left(business_unit, 1) AS unit_code,
    left(lang, 3) AS lang_code, recording_link, legs, total_sec, opportunity, sale,
    {" + ".join(SCORED_BEHAVIOURS)} AS behaviours, {", ".join(SCORED_BEHAVIOURS)}
FROM calls c JOIN outcomes x ON {build_join_condition("c", "x")}
WHERE total_sec <= 28800"""


def build_adherence_sql(windows_sql: str) -> str:
    return f"""
SELECT {_WINDOW}, expert_id, client_code, unit_code, {build_ratio_sql("behaviours", "10 * opportunity")}
FROM ({build_call_records_sql(windows_sql)}) GROUP BY ALL"""


def build_override_rates_sql(windows_sql: str) -> str:
    return f"""
SELECT {_WINDOW}, expert_id, client, business_unit, {build_ratio_sql("overridden", "flagged")}
FROM (
    SELECT {_WINDOW}, expert_id, client, business_unit, interaction_id,
        max(overridden) AS overridden, max(flagged) AS flagged
    FROM ({RESOLVED_ACTIONS}) JOIN ({windows_sql}) ON action_date {_IN_WINDOW}
    GROUP BY ALL)
GROUP BY ALL"""


def build_transfer_durations_sql(windows_sql: str) -> str:
    return f"""
SELECT {_WINDOW}, expert_id, client, business_unit, sum(length_sec)::BIGINT AS num,
    count(dialed_number) AS den, {calc("sum(length_sec)", "count(dialed_number)", 1)} AS calc
FROM ({TAGGED_TRANSFERS}) JOIN ({windows_sql}) ON event_date {_IN_WINDOW}
GROUP BY ALL"""


def longest(tagged_calls_sql: str, windows_sql: str) -> str:
    return f"""
SELECT {_WINDOW}, expert_id, client, business_unit, length_sec, recording_link
FROM ({tagged_calls_sql}) JOIN ({windows_sql}) ON event_date {_IN_WINDOW}
WHERE {HAS_EXPERT_AND_RECORDING} AND length_sec IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY {_WINDOW}, expert_id, client, business_unit ORDER BY {LONGEST_FIRST}) = 1"""


_SUPPORT_FILTER = "client = 'Quelvo' AND business_unit = 'Support'"

KPI_METRIC = build_programme_kpi_sql("resolution time")

BEHAVIOUR_FLAGS = (
    f"SELECT * EXCLUDE ({_WINDOW}) FROM ({build_behaviour_flags_sql(ONE_WINDOW)})"
)

FUNNEL_ROLLUP = (
    f"SELECT * EXCLUDE ({_WINDOW}) FROM ({build_funnel_rollup_sql(ONE_WINDOW)})"
)

INBOUND_ROLLUP = (
    f"SELECT * EXCLUDE ({_WINDOW}, legs) FROM ({build_inbound_rollup_sql(ONE_WINDOW)})"
)

OUTBOUND_ROLLUP = (
    f"SELECT * EXCLUDE ({_WINDOW}) FROM ({build_outbound_rollup_sql(ONE_WINDOW)})"
)

STITCH_CALLS = f"SELECT * EXCLUDE ({_WINDOW}, {', '.join(SCORED_BEHAVIOURS)}) FROM ({build_call_records_sql(ONE_WINDOW)})"

BEHAVIOUR_ADHERENCE = f"""
SELECT * EXCLUDE ({_WINDOW}) FROM ({build_adherence_sql(ONE_WINDOW)})
WHERE client_code = 'Q' AND unit_code = 'S'"""

THREE_WINDOWS = """
SELECT day - 14 AS window_start, day AS window_end
FROM (VALUES (DATE '2026-03-06'), (DATE '2026-03-13'), (DATE '2026-03-20')) fridays(day)"""

ROLLING_ADHERENCE = f"""
SELECT window_end, client_code, unit_code, expert_id, num, den, calc
FROM ({build_adherence_sql(THREE_WINDOWS)})"""

OVERRIDE_RATE = f"""
SELECT * EXCLUDE ({_WINDOW}) FROM ({build_override_rates_sql(ONE_WINDOW)})
WHERE client = 'Quelvo' AND business_unit = 'Mobility'"""

TRANSFER_DURATION = f"""
SELECT * EXCLUDE ({_WINDOW}) FROM ({build_transfer_durations_sql(ONE_WINDOW)}) WHERE {_SUPPORT_FILTER}"""

LONGEST_CALL = f"""
SELECT expert_id, recording_link FROM ({longest(TAGGED_SEGMENTS, ONE_WINDOW)})
WHERE {_SUPPORT_FILTER} AND length_sec >= 1500"""

LONGEST_TRANSFER = f"""
SELECT expert_id, recording_link FROM ({longest(TAGGED_TRANSFERS, ONE_WINDOW)})
WHERE {_SUPPORT_FILTER} AND length_sec >= 90"""

TOP_PER_ENTITY = f"""
SELECT expert_id,
    row_number() OVER (PARTITION BY expert_id ORDER BY {LONGEST_FIRST})::INTEGER AS place,
    recording_link, length_sec, started AS segstart
FROM (
    SELECT * FROM ({TAGGED_SEGMENTS}) WHERE {HAS_EXPERT_AND_RECORDING} AND length_sec >= 90
    QUALIFY row_number() OVER (
        PARTITION BY expert_id, recording_link ORDER BY {LONGEST_FIRST}) = 1)
QUALIFY place <= 3"""
