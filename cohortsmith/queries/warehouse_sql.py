"""DuckDB SQL for the expected results of the warehouse read, validation and maintenance queries."""

from cohortsmith.queries.metrics_sql import RESOLVED_ACTIONS
from cohortsmith.queries.standard_sql import (
    THIS_WEEK,
    TYPED_EVENTS,
    build_week_end_sql,
    build_ratio_sql,
)
from cohortsmith.queries.weekly_sql import ROLLING_COHORTS, build_rolling_ranks_sql

TABLE_SOURCE = f"""
SELECT unnest(['table', 'path']) AS binding, *
FROM (
    SELECT client, lower(metric) AS metric, count(*) AS row_count, sum(numerator)::BIGINT AS num,
        sum(denominator)::BIGINT AS den
    FROM metric_facts WHERE metric_date {THIS_WEEK} GROUP BY ALL)"""

JOIN_CALENDAR = f"""
SELECT CASE WHEN metric_date BETWEEN DATE '2026-01-31' AND DATE '2026-03-20'
        THEN {build_week_end_sql("metric_date")} END AS week_end,
    client, metric, site, count(*) AS row_count, {build_ratio_sql()}
FROM metric_facts GROUP BY ALL"""

JOIN_EFFECTIVE_DATED = """
SELECT s.reservation_id, s.routing_key, s.event_date, s.segstart,
    r.client, r.business_unit, r.subclient, r.valid_from
FROM call_segments s LEFT JOIN routing_dim r ON lower(s.routing_key) = lower(r.routing_key)
    AND s.event_date BETWEEN r.valid_from AND coalesce(r.valid_to, 'infinity')"""

RESOLVE_ENTITY = f"SELECT * EXCLUDE (overridden, flagged) FROM ({RESOLVED_ACTIONS})"

EVENT_INGEST = f"""
SELECT feed, load_date, event_name, behaviour, call_id, event_time, local_date,
    CASE WHEN coalesce(cardinality(payload), 0) = 0 THEN 'no_payload'
        WHEN event_name IS NULL THEN 'no_name'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN call_id IS NULL THEN 'no_call_id' END AS reject_reason
FROM ({TYPED_EVENTS})"""

METRIC_FACT_VALIDATION = """
SELECT load_date,
    CASE WHEN expert_id IS NULL THEN 'no_expert'
        WHEN metric IS NULL OR client IS NULL OR metric_date IS NULL THEN 'no_scope'
        WHEN numerator IS NULL OR denominator IS NULL THEN 'no_value'
        WHEN denominator < 0 THEN 'reversal'
        WHEN denominator = 0 THEN 'empty' ELSE 'ok' END AS verdict,
    count(*) AS row_count, count(DISTINCT metric_facts) AS distinct_rows
FROM metric_facts GROUP BY ALL"""

WEEKLY_TOTALS_UPSERT = f"""
SELECT {build_week_end_sql("metric_date")} AS week_end, expert_id, metric, client, site, {build_ratio_sql()},
    max(load_date) AS last_load
FROM metric_facts WHERE metric_date IS NOT NULL GROUP BY ALL"""

COHORT_HISTORY_UPSERT = f"""
WITH versions AS (
    SELECT true AS early, * FROM ({build_rolling_ranks_sql("load_date <= window_end + 1")})
    WHERE percentile >= 0.75
    UNION ALL SELECT false, * FROM ({ROLLING_COHORTS}))
SELECT window_end, client, expert_id, metric, site,
    CASE WHEN count(*) = 2 THEN 'kept' WHEN bool_or(early) THEN 'withdrawn' ELSE 'added' END
        AS status,
    max(calc) FILTER (early) AS first_calc, max(percentile) FILTER (early) AS first_percentile,
    max(calc) FILTER (NOT early) AS calc, max(percentile) FILTER (NOT early) AS percentile
FROM versions GROUP BY window_end, client, expert_id, metric, site"""
