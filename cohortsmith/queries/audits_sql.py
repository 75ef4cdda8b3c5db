"""DuckDB reference SQL for the raw table audits."""

from cohortsmith.queries.standard_sql import THIS_WEEK, TYPED_EVENTS

EVENT_WINDOW = f"""
SELECT feed, local_date {THIS_WEEK} AS in_local,
    event_time BETWEEN TIMESTAMP '2026-02-27' AND TIMESTAMP '2026-03-14' AS in_instant,
    (event_time - INTERVAL 5 HOUR)::DATE {THIS_WEEK} AS in_shifted,
    coalesce(load_date >= '2026-02-27', false) AS in_load, count(*) AS event_count
FROM ({TYPED_EVENTS}) WHERE event_name = 'checklist_hit' AND event_time IS NOT NULL
GROUP BY ALL"""

EVENT_LATENESS = rf"""
WITH lags AS (
    SELECT feed,
        CASE WHEN regexp_full_match(load_date, '\d\d\d\d-\d\d-\d\d')
            THEN try_cast(load_date AS DATE) - event_time::DATE END::INTEGER AS lag_days,
        count(*) AS event_count
    FROM ({TYPED_EVENTS}) GROUP BY ALL)
SELECT *,
    (SELECT sum(event_count) FROM lags b WHERE b.feed = a.feed AND b.lag_days <= a.lag_days)
    / (SELECT sum(event_count) FROM lags b WHERE b.feed = a.feed AND b.lag_days IS NOT NULL)
        AS arrived_share
FROM lags a"""

CALL_JOIN_COVERAGE = f"""
WITH calls AS (
    SELECT reservation_id, min(event_date) AS call_date FROM call_segments
    WHERE reservation_id IS NOT NULL GROUP BY ALL),
tags AS (
    SELECT reservation_id, count(*) AS tags, count(recording_link) AS links
    FROM call_tags GROUP BY ALL)
SELECT call_date, count(*) AS calls, count(*) FILTER (tags IS NULL) AS untagged,
    count(*) FILTER (tags > 1) AS multi_tagged, count(*) FILTER (links > 0) AS recorded,
    count(*) FILTER (reservation_id IN (SELECT reservation_id FROM sales_funnel)) AS with_funnel,
    count(*) FILTER (reservation_id IN (SELECT call_id FROM ({TYPED_EVENTS}))) AS with_events
FROM calls LEFT JOIN tags USING (reservation_id) GROUP BY call_date"""

ROSTER_CONFLICTS = """
SELECT login, count(*) AS actions, count(*) FILTER (holders = 0) AS unresolved,
    count(*) FILTER (holders > 1) AS ambiguous
FROM (
    SELECT lower(trim(created_by, ' ')) AS login,
        (SELECT count(DISTINCT expert_id) FROM roster r
         WHERE lower(trim(r.login, ' ')) = lower(trim(created_by, ' '))
            AND (created_at - INTERVAL 5 HOUR)::DATE BETWEEN valid_from AND valid_to) AS holders
    FROM override_actions WHERE trim(created_by, ' ') <> 'Web')
GROUP BY login HAVING unresolved + ambiguous > 0"""

KEY_SHARES = f"""
SELECT source_table, key_value, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS share
FROM (
    SELECT 'metric_facts' AS source_table, expert_id AS key_value FROM metric_facts
    UNION ALL SELECT 'call_tags', expert_id FROM call_tags
    UNION ALL SELECT 'behaviour_events', call_id FROM ({TYPED_EVENTS}))
WHERE key_value IS NOT NULL GROUP BY source_table, key_value"""
