"""DuckDB reference SQL for the expected state of each streaming table after all input arrives."""

from cohortsmith.queries import metrics_sql
from cohortsmith.queries.standard_sql import (
    NOT_TRAINING,
    ONE_WINDOW,
    SCORED_BEHAVIOURS,
    TYPED_EVENTS,
    build_week_end_sql,
    build_kpi_sql,
    build_ratio_sql,
)

STREAM_KPI_WINDOWS = f"""
SELECT window_end, expert_id, metric, client, site, {build_ratio_sql()}
FROM (SELECT *, metric_date + unnest(range(15))::INTEGER AS window_end
      FROM metric_facts WHERE lower(metric) = 'talk time')
WHERE isodow(window_end) = 5 GROUP BY ALL"""

STREAM_THRESHOLD_COHORT = f"""
SELECT * FROM ({build_kpi_sql("lower(metric) = 'resolution time' AND client IS NOT NULL")})
WHERE den >= 10 AND calc >= 2000 AND {NOT_TRAINING}"""

STREAM_CHECKLIST_PROGRESS = f"""
SELECT call_id, count(*) AS hits, min(event_time) AS first_hit, max(event_time) AS last_hit,
    count(DISTINCT behaviour) FILTER (behaviour IN {tuple(SCORED_BEHAVIOURS)})::INTEGER AS behaviours
FROM (
    SELECT DISTINCT call_id, behaviour, event_time FROM ({TYPED_EVENTS})
    WHERE event_name = 'checklist_hit' AND event_time IS NOT NULL AND call_id IS NOT NULL)
GROUP BY call_id"""

STREAM_BEHAVIOUR_ADHERENCE = f"""
SELECT client_code, unit_code, expert_id, num, den, calc
FROM ({metrics_sql.build_adherence_sql(ONE_WINDOW)})"""

STREAM_SLOW_TRANSFERS = f"""
SELECT reservation_id, expert_id, client, started AS outdial_segstart,
    length_sec AS handover_sec, recording_link
FROM ({metrics_sql.TAGGED_TRANSFERS}) WHERE length_sec BETWEEN 90 AND 28800"""

STREAM_OVERRIDE_RATE = f"""
SELECT client, business_unit, expert_id, num, den, calc
FROM ({metrics_sql.build_override_rates_sql(ONE_WINDOW)})"""

STREAM_LONGEST_CALL = f"""
SELECT expert_id, {build_week_end_sql("event_date")} AS week_end, length_sec, recording_link
FROM ({metrics_sql.TAGGED_SEGMENTS})
WHERE {metrics_sql.HAS_EXPERT_AND_RECORDING} AND event_date IS NOT NULL AND length_sec >= 1500
QUALIFY row_number() OVER (
    PARTITION BY expert_id, week_end ORDER BY {metrics_sql.LONGEST_FIRST}) = 1"""

STREAM_CALL_STITCHING = """
SELECT reservation_id, count(*) FILTER (NOT is_leg) AS segments, count(*) FILTER (is_leg) AS legs,
    sum(coalesce(talk_sec, 0) + coalesce(wrap_sec, 0))::BIGINT AS total_sec,
    min(started) AS segstart,
    first(who ORDER BY started, is_leg, who NULLS LAST) FILTER (started IS NOT NULL) AS employee
FROM (
    SELECT reservation_id, false AS is_leg, answering_id AS who, segstart AS started,
        talk_sec, wrap_sec
    FROM call_segments WHERE direction = 'inbound'
    UNION ALL
    SELECT inbound_reservation_id, true, originating_id, segstart, talk_sec, wrap_sec
    FROM outbound_legs WHERE disposition NOT IN ('timed_out', 'rejected'))
WHERE reservation_id IS NOT NULL
GROUP BY reservation_id HAVING segments >= 1 AND total_sec <= 28800"""
