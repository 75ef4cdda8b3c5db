"""DuckDB SQL equivalents of the single-operator queries."""

from cohortsmith.queries import metrics_sql
from cohortsmith.queries.standard_sql import (
    ONE_WINDOW,
    RANKED_ROWS,
    SCORED_BEHAVIOURS,
    THIS_WEEK,
    TYPED_EVENTS,
    calc,
    build_canonical_id_sql,
    build_week_end_sql,
    build_kpi_sql,
    build_programme_kpi_sql,
    build_ratio_sql,
    build_duration_sql,
)

_METRIC_ROWS = build_kpi_sql("true")

SCOPE_FILTER = f"""
SELECT * FROM metric_facts
WHERE lower(metric) = 'resolution time' AND client = 'SUP-Quelvo' AND metric_date {THIS_WEEK}"""

RATIO_METRIC = f"""
SELECT client, lower(metric) AS metric, metric_date, {build_ratio_sql()} FROM metric_facts GROUP BY ALL"""

VALIDITY_FILTER = f"SELECT * FROM ({_METRIC_ROWS}) WHERE den >= 50"

EXCLUDE_CONTAINS = f"""
SELECT * FROM ({_METRIC_ROWS})
WHERE site IS NULL OR site NOT ILIKE '%trn%' AND site NOT ILIKE '%remote%'"""

COLUMN_FILTERS = f"""
SELECT * FROM ({_METRIC_ROWS})
WHERE lower(trim(metric, ' ')) IS DISTINCT FROM 'promoter score' AND num < 0"""

SELECT_THRESHOLD = f"""
SELECT * EXCLUDE (percentile) FROM ({RANKED_ROWS})
WHERE lower(metric) = 'sentiment' AND calc >= 90"""

SELECT_PERCENTILE = f"""
SELECT * FROM ({RANKED_ROWS}) WHERE lower(metric) = 'first call fix' AND percentile >= 0.8"""

LABEL_COHORT = f"""
SELECT *, '2' AS cohort, 'Praise' AS coaching_override,
    'https://reports.example.invalid/praise' AS recording_link
FROM ({SELECT_PERCENTILE}) WHERE client = 'SUP-Quelvo'"""

FLAG_COMPARISON = f"""
SELECT m.*, p.metric AS promoter__metric, p.client AS promoter__client, p.site AS promoter__site,
    p.num AS promoter__num, p.den AS promoter__den, p.calc AS promoter__calc,
    coalesce(bool_or(p.den >= 1 AND p.calc >= 20) OVER (PARTITION BY expert_id), false)
        AS promoter__is_outlier
FROM ({LABEL_COHORT}) m LEFT JOIN ({build_programme_kpi_sql("promoter score")}) p USING (expert_id)"""

KEEP_FLAGGED = f"SELECT * FROM ({FLAG_COMPARISON}) WHERE promoter__is_outlier"

PROMOTE_METRICS = f"""
SELECT * RENAME (num AS primary__num, den AS primary__den, calc AS primary__calc),
    promoter__num AS num, promoter__den AS den, promoter__calc AS calc
FROM ({FLAG_COMPARISON})"""

ENRICH = f"""
SELECT m.* REPLACE (e.recording_link AS recording_link)
FROM ({LABEL_COHORT}) m
LEFT JOIN ({metrics_sql.longest(metrics_sql.TAGGED_SEGMENTS, ONE_WINDOW)}) e
    ON m.expert_id = e.expert_id AND e.client = 'Quelvo' AND e.business_unit = 'Support'
    AND e.length_sec >= 90"""

SEGMENT_FILTER = metrics_sql.SALES_ROWS

MIN_DURATION_FILTER = f"""
SELECT reservation_id, answering_id, segstart, {build_duration_sql("segstart", "segstop")} AS length_sec
FROM call_segments WHERE length_sec >= 1500"""

DEFAULT_DIMENSIONS = """
SELECT coalesce(client, 'Client Unknown') AS client,
    coalesce(business_unit, 'Business Unit Unknown') AS business_unit, count(*) AS lines
FROM action_staging GROUP BY ALL"""

BIND_WINDOW = """
SELECT window_end - 14 AS window_start, window_end, direction, count(*) AS segments
FROM call_segments JOIN (SELECT DATE '2026-02-13' + 7 * range::INTEGER AS window_end FROM range(7))
    ON event_date BETWEEN window_end - 14 AND window_end
GROUP BY ALL"""

UNION_FEEDS = """
SELECT reservation_id, disposition, segstart,
    coalesce(talk_sec, 0) + coalesce(wrap_sec, 0) AS seconds, NULL AS parent_id
FROM call_segments
UNION ALL
SELECT outbound_reservation_id, disposition, segstart,
    coalesce(talk_sec, 0) + coalesce(wrap_sec, 0), inbound_reservation_id
FROM outbound_legs"""

FIRST_TOUCH = """
SELECT interaction_id, segstart, if(segstart IS NULL, NULL, answering_id) AS answering_id,
    if(segstart IS NULL, NULL, reservation_id) AS reservation_id,
    if(segstart IS NULL, NULL, routing_key) AS routing_key
FROM call_segments s
QUALIFY row_number() OVER (
    PARTITION BY interaction_id
    ORDER BY segstart, s.answering_id, s.reservation_id, s.routing_key) = 1"""

JOIN_CALL_TAGS = f"""
SELECT reservation_id, dialed_number, outdial_segstart, tags, recording_link
FROM call_transfers
LEFT JOIN (
    SELECT reservation_id, count(*) AS tags, min(recording_link) AS recording_link
    FROM call_tags GROUP BY ALL) USING (reservation_id)
WHERE event_date {THIS_WEEK}"""

ATTACH_CALL_FACTS = f"""
SELECT reservation_id, segstart, if(opportunity > 0, 1, 0) AS opportunity,
    if(sale_count > 0, 1, 0) AS sale, coalesce({" + ".join(SCORED_BEHAVIOURS)}, 0) AS behaviours
FROM call_segments
LEFT JOIN ({metrics_sql.build_funnel_rollup_sql(ONE_WINDOW)}) USING (reservation_id)
LEFT JOIN ({metrics_sql.build_behaviour_flags_sql(ONE_WINDOW)}) ON call_id = reservation_id
WHERE event_date {THIS_WEEK}"""

CHECKLIST_SCORE = f"""
SELECT client_code, unit_code, lang_code, {build_ratio_sql("behaviours", "10 * opportunity")}
FROM ({metrics_sql.STITCH_CALLS}) GROUP BY ALL"""

MERGE_FLAGS = """
SELECT interaction_id, max(flagged) AS flagged, max(overridden) AS overridden
FROM override_actions GROUP BY ALL"""

DEDUP_RATE = f"""
SELECT action_date, {build_ratio_sql("overridden", "flagged")}
FROM (
    SELECT (created_at - INTERVAL 5 HOUR)::DATE AS action_date, interaction_id,
        max(overridden) AS overridden, max(flagged) AS flagged
    FROM override_actions WHERE trim(created_by, ' ') <> 'Web' GROUP BY ALL)
GROUP BY ALL"""

MEAN_DURATION = f"""
SELECT *, {calc(factor=1)} AS calc
FROM (
    SELECT outdial_type, disposition, client,
        sum({build_duration_sql("outdial_segstart", "segstop")})::BIGINT AS num, count(dialed_number) AS den
    FROM call_transfers JOIN call_tags USING (reservation_id) GROUP BY ALL)"""

SCALAR_MAP_MATH = f"""
SELECT feed, num, den, {calc(factor=100_000)} AS calc, lacks_ids
FROM (
    SELECT feed, count(*) FILTER (payload['note'] <> '') AS num, count(*) AS den,
        bool_or(payload['reservation_id'] IS NULL)::INTEGER AS lacks_ids
    FROM behaviour_events GROUP BY feed)"""

SCALAR_DATETIME = f"""
SELECT feed, event_time::DATE::VARCHAR AS utc_day, local_date,
    (event_time - INTERVAL 5 HOUR)::DATE AS shifted_date, count(*) AS events,
    {build_duration_sql("min(event_time)", "max(event_time)")} AS span_sec,
    {build_week_end_sql("local_date")} AS week_end
FROM ({TYPED_EVENTS}) GROUP BY ALL"""

SCALAR_STRING = f"""
SELECT answering_id, {build_canonical_id_sql("answering_id")} AS expert_id,
    answering_id || '-' || strftime(event_date, '%Y-%m-%d') AS employee_day,
    lower(trim(routing_key, ' ')) AS route, left(direction, 3) AS direction_code,
    lower(disposition) LIKE '%transfer' AS transferred
FROM call_segments"""
