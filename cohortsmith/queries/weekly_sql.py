"""DuckDB SQL implementation of the weekly run, driven by the same job table."""

from cohortsmith.queries import metrics_sql
from cohortsmith.queries.jobs_sql import JOB_CATCH_ALL
from cohortsmith.queries.standard_sql import (
    NOT_TRAINING,
    percentile,
    ranked,
    build_ratio_sql,
)

_JOB_WINDOWS = "SELECT DISTINCT window_start, window_end FROM asked"
_SCOPE_COLUMNS = "window_start, window_end, client, business_unit"

_SELECTION_PREDICATE = """
CASE WHEN side = 'both' THEN judged >= cut OR judged <= 1::DOUBLE - cut
    WHEN (side = 'best') = (direction = 'higher_is_good') THEN judged >= cut
    ELSE judged <= cut END"""

# Expand each job into a primary row and an optional comparison row, then filter out invalid jobs.
_JOBS_CTE = """
requests AS (
    SELECT * EXCLUDE (selection), lower(coalesce(selection.basis, 'percentile')) AS basis,
        coalesce(selection.cut, 0.95) AS cut,
        lower(coalesce(selection.direction, 'higher_is_good')) AS direction,
        lower(coalesce(selection.side, 'worst')) AS side
    FROM (
        SELECT job_no, 'primary' AS role, kind, metric, client, business_unit, selection,
            date_start AS window_start, date_end AS window_end
        FROM job_specs
        UNION ALL
        SELECT job_no, 'comparison', comparison.kind, coalesce(comparison.metric, metric),
            coalesce(comparison.client, client), coalesce(comparison.business_unit, business_unit),
            comparison.selection, date_start, date_end
        FROM job_specs WHERE comparison IS NOT NULL)),
faulty AS (
    SELECT job_no FROM requests
    WHERE coalesce(kind, '') NOT IN ('metric', 'adherence', 'override', 'transfer')
        OR client IS NULL OR window_start IS NULL OR window_end IS NULL
        OR if(kind = 'metric', metric, business_unit) IS NULL
        OR basis NOT IN ('percentile', 'calc') OR side NOT IN ('best', 'worst', 'both')
        OR direction NOT IN ('higher_is_good', 'lower_is_good') OR side = 'both' AND basis = 'calc'
    UNION
    SELECT job_no FROM job_specs
    WHERE kind = 'override' AND (site_equals IS NOT NULL OR len(site_exclude) > 0)
        OR exemplar IS NOT NULL AND (coalesce(exemplar.kind, '') NOT IN ('call', 'transfer')
            OR coalesce(exemplar.business_unit, business_unit) IS NULL)),
jobs AS (SELECT * FROM job_specs ANTI JOIN faulty USING (job_no)),
asked AS (SELECT * FROM requests SEMI JOIN jobs USING (job_no))"""

_STAGES_CTE = f"""
WITH {_JOBS_CTE},
other_sources AS (
    SELECT 'adherence' AS kind, * RENAME (client_code AS client, unit_code AS business_unit)
    FROM ({metrics_sql.build_adherence_sql(_JOB_WINDOWS)})
    UNION ALL SELECT 'override', * FROM ({metrics_sql.build_override_rates_sql(_JOB_WINDOWS)})
    UNION ALL SELECT 'transfer', * FROM ({metrics_sql.build_transfer_durations_sql(_JOB_WINDOWS)})),
measured AS MATERIALIZED (
    SELECT job_no, role, expert_id, f.metric, f.client, site, {build_ratio_sql()}
    FROM asked a JOIN metric_facts f ON lower(f.metric) = lower(a.metric) AND f.client = a.client
        AND metric_date BETWEEN window_start AND window_end
    WHERE kind = 'metric' GROUP BY ALL
    UNION ALL
    SELECT job_no, role, expert_id, NULL, client, NULL, num, den, calc
    FROM asked JOIN other_sources USING (kind, {_SCOPE_COLUMNS})),
candidates AS (
    SELECT m.*, denominator_limit IS NULL OR den >= denominator_limit AS valid,
        valid AND (site_equals IS NULL OR site = site_equals) AND NOT coalesce(list_bool_or(
            [contains(lower(site), lower(needle)) FOR needle IN site_exclude]), false) AS eligible
    FROM measured m JOIN jobs USING (job_no) WHERE role = 'primary'),
judgements AS MATERIALIZED (
    SELECT job_no, expert_id, metric, client, site, num, den, calc, percentile,
        {_SELECTION_PREDICATE} AS selected
    FROM (
        SELECT c.*, cut, direction, side,
            if(basis = 'calc', NULL, {percentile("calc", "job_no")}) AS percentile,
            coalesce(percentile, calc) AS judged
        FROM candidates c JOIN asked USING (job_no, role) WHERE eligible AND den >= 1)),
members AS (SELECT * EXCLUDE (selected) FROM judgements WHERE selected),
pairs AS MATERIALIZED (
    SELECT job_no, expert_id, m.site, c.num, c.den, c.calc, m.calc AS primary_calc, m.percentile
    FROM members m JOIN measured c USING (job_no, expert_id) WHERE role = 'comparison'),
flagged AS (
    SELECT job_no, expert_id
    FROM (
        SELECT *, if(basis = 'calc', calc, {percentile("calc", "job_no")}) AS judged
        FROM pairs JOIN asked USING (job_no) WHERE role = 'comparison' AND den >= 1)
    WHERE {_SELECTION_PREDICATE}),
remaining AS (
    SELECT * FROM pairs SEMI JOIN flagged USING (job_no, expert_id)
    UNION ALL
    SELECT job_no, expert_id, site, num, den, calc, NULL, percentile
    FROM members JOIN jobs USING (job_no) WHERE comparison IS NULL),
recordings AS (
    SELECT 'call' AS kind, * FROM ({metrics_sql.longest(metrics_sql.TAGGED_SEGMENTS, _JOB_WINDOWS)})
    UNION ALL
    SELECT 'transfer', * FROM ({metrics_sql.longest(metrics_sql.TAGGED_TRANSFERS, _JOB_WINDOWS)})),
examples AS (
    SELECT job_no, expert_id, recording_link
    FROM jobs j JOIN recordings r ON r.kind = exemplar.kind
        AND window_start = date_start AND window_end = date_end
        AND r.client = coalesce(exemplar.client, j.client)
        AND r.business_unit = coalesce(exemplar.business_unit, j.business_unit)
        AND length_sec >= coalesce(exemplar.min_seconds, 90)),
cohorts AS (
    SELECT remaining.*, coalesce(cohort_id, '') AS cohort,
        coalesce(coaching_override, '') AS coaching_override,
        if(exemplar IS NULL, coalesce(reference_link, ''), recording_link) AS recording_link
    FROM remaining JOIN jobs USING (job_no) LEFT JOIN examples USING (job_no, expert_id))"""

WEEKLY_COHORT_RUN = f"{_STAGES_CTE} SELECT * FROM cohorts"

RUN_SUMMARY = f"""{_STAGES_CTE},
counts AS (
    SELECT job_no,
        (SELECT count(*) FROM candidates c WHERE c.job_no = j.job_no) AS rows_raw,
        (SELECT count(*) FROM candidates c WHERE c.job_no = j.job_no AND valid) AS rows_valid,
        (SELECT count(*) FROM candidates c WHERE c.job_no = j.job_no AND eligible) AS rows_eligible,
        (SELECT count(*) FROM cohorts c WHERE c.job_no = j.job_no) AS rows_out
    FROM jobs j)
SELECT job_no, coalesce(job_name, 'unnamed') AS job_name,
    if(rows_raw IS NULL, 'failed', 'success') AS status, counts.* EXCLUDE (job_no)
FROM job_specs LEFT JOIN counts USING (job_no)"""

COHORT_BATCH = f"""{_STAGES_CTE}
SELECT members.* FROM members JOIN jobs USING (job_no) WHERE kind = 'metric'"""

WEEKLY_RUN_RESTART = f"""{_STAGES_CTE},
names AS (
    SELECT job_no,
        coalesce(job_name, 'unnamed') || '_cohort_' || coalesce(cohort_id, '') AS raw,
        trim(regexp_replace(raw, '[^A-Za-z0-9.-]+', '_', 'g'), '_') || '_2026-03-12' AS base
    FROM jobs),
versions AS (SELECT *, row_number() OVER (PARTITION BY base ORDER BY job_no) AS n FROM names)
SELECT job_no, if(n = 1, base, base || '_v' || n) AS output_name,
    (SELECT count(*) FROM cohorts c WHERE c.job_no = v.job_no) AS row_count
FROM versions v"""

COACHING_ASSIGNMENT = f"""{_STAGES_CTE}
SELECT DISTINCT expert_id, job_no, cohort, coaching_override, recording_link,
    count(DISTINCT job_no) OVER (PARTITION BY expert_id) AS job_count
FROM cohorts WHERE expert_id IS NOT NULL
QUALIFY job_no = min(job_no) OVER (PARTITION BY expert_id)"""

COACHING_FOLLOW_THROUGH = f"""
SELECT expert_id, job_no, coaching_override,
    CASE WHEN bool_or(on_topic) THEN 'coached' WHEN bool_or(status = 'held') THEN 'other_topic'
        WHEN count(wait) > 0 THEN 'not_held' ELSE 'not_booked' END AS outcome,
    count(DISTINCT booking_id) FILTER (on_topic) AS sessions,
    (min(wait) FILTER (on_topic))::INTEGER AS wait_days
FROM (
    SELECT a.*, s.booking_id, s.status, s.session_date - j.date_end AS wait,
        s.status = 'held' AND s.topic = a.coaching_override AS on_topic
    FROM ({COACHING_ASSIGNMENT}) a JOIN job_specs j USING (job_no)
    LEFT JOIN coaching_sessions s
        ON s.expert_id = a.expert_id AND s.session_date - j.date_end BETWEEN 1 AND 14)
GROUP BY ALL"""

BATCH_OVERLAP = f"""
WITH lists AS (
    SELECT job_no, list(DISTINCT expert_id) AS ids FROM ({COHORT_BATCH})
    WHERE expert_id IS NOT NULL GROUP BY job_no)
SELECT a.job_no AS job_a, b.job_no AS job_b, len(a.ids) AS size_a, len(b.ids) AS size_b,
    len(list_intersect(a.ids, b.ids)) AS shared, shared / (size_a + size_b - shared) AS jaccard
FROM lists a JOIN lists b ON a.job_no < b.job_no"""

SELECTION_TRACE = f"""{_STAGES_CTE}
SELECT * EXCLUDE (selected),
    CASE WHEN NOT selected THEN 'missed_cut'
        WHEN EXISTS (
            FROM cohorts c
            WHERE c.job_no = j.job_no AND c.expert_id IS NOT DISTINCT FROM j.expert_id
        ) THEN 'selected' ELSE 'failed_comparison' END AS verdict
FROM judgements j
UNION ALL
SELECT job_no, expert_id, metric, client, site, num, den, calc, NULL,
    CASE WHEN valid IS NOT TRUE THEN 'below_denominator_limit'
        WHEN eligible IS NOT TRUE THEN 'site_excluded' ELSE 'not_measured' END
FROM candidates WHERE (eligible AND den >= 1) IS NOT TRUE"""

_NEXT_JOBS = """
SELECT * REPLACE (DATE '2026-03-06' AS date_start, DATE '2026-03-20' AS date_end,
    if(regexp_full_match(cohort_id, '[0-9]+'), (cohort_id::BIGINT + 1)::VARCHAR, cohort_id)
        AS cohort_id)
FROM job_specs"""

JOB_ROLL_FORWARD = f"""{_STAGES_CTE},
next_jobs AS ({_NEXT_JOBS}),
next_cohorts AS (WITH job_specs AS (FROM next_jobs) FROM ({WEEKLY_COHORT_RUN})),
experts AS (
    SELECT job_no, bool_or(NOT later) AS now, bool_or(later) AS next
    FROM (SELECT job_no, expert_id, false AS later FROM cohorts
          UNION ALL SELECT job_no, expert_id, true FROM next_cohorts)
    WHERE expert_id IS NOT NULL GROUP BY job_no, expert_id)
SELECT job_no, coalesce(j.job_name, 'unnamed') AS job_name, coalesce(j.cohort_id, '') AS cohort,
    coalesce(n.cohort_id, '') AS next_cohort, count(*) FILTER (next AND NOT now) AS entered,
    count(*) FILTER (next AND now) AS stayed, count(*) FILTER (now AND NOT next) AS departed
FROM jobs j JOIN next_jobs n USING (job_no) LEFT JOIN experts USING (job_no) GROUP BY ALL"""


def build_rolling_ranks_sql(predicate: str = "true") -> str:
    """Build SQL to rank resolution times in seven rolling windows of facts matching `predicate`."""
    aggregate_sql = f"""
SELECT cohort, window_start, window_end, expert_id, metric, client, site, {build_ratio_sql()}
FROM metric_facts
JOIN (
    SELECT (week + 1)::VARCHAR AS cohort, DATE '2026-02-13' + 7 * week::INTEGER AS window_end,
        window_end - 14 AS window_start
    FROM range(7) weeks(week)) ON metric_date BETWEEN window_start AND window_end
WHERE lower(metric) = 'resolution time' AND client IS NOT NULL AND {predicate}
GROUP BY ALL"""
    return ranked(aggregate_sql, f"den >= 10 AND {NOT_TRAINING}", "window_end, client")


ROLLING_COHORTS = (
    f"SELECT * FROM ({build_rolling_ranks_sql()}) WHERE percentile >= 0.75"
)

WRITE_COHORT_VERSIONS = f"""
SELECT 'Pace_everyone_cohort_16_2026-03-12' || unnest(['', '_v2', '_v3']) AS output_name,
    expert_id, metric, site, num, den, calc, percentile
FROM ({JOB_CATCH_ALL})"""
