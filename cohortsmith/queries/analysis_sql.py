"""DuckDB reference SQL for the expert and cohort analytics. Iterative algorithms are unrolled."""

from cohortsmith.queries.metrics_sql import STITCH_CALLS, build_call_records_sql
from cohortsmith.queries.standard_sql import (
    END,
    ONE_WINDOW,
    RANKED_ROWS,
    SCORED_BEHAVIOURS,
    THIS_WEEK,
    percentile,
    build_ratio_sql,
)
from cohortsmith.queries.weekly_sql import ROLLING_COHORTS

_EXPERT_RATIOS = f"""
SELECT client, expert_id, lower(metric) AS metric,
    sum(numerator)::DOUBLE / sum(denominator)::DOUBLE AS ratio
FROM metric_facts
WHERE metric_date {THIS_WEEK}
    AND expert_id IS NOT NULL AND client IS NOT NULL AND metric IS NOT NULL
GROUP BY ALL HAVING sum(denominator) >= 10 AND count(numerator) > 0"""

_SCORECARD_COLUMNS = ", ".join(
    f"""max(ratio) FILTER (metric = '{metric}') AS {name},
    max(pct) FILTER (metric = '{metric}') AS {name}_pct"""
    for name, metric in {
        "pace": "resolution time",
        "callbacks": "callback rate",
        "selling": "sales rate",
        "sentiment": "sentiment",
    }.items()
)

EXPERT_SCORECARD = f"""
SELECT client, expert_id, {_SCORECARD_COLUMNS}
FROM (SELECT *, {percentile("ratio", "client, metric")} AS pct FROM ({_EXPERT_RATIOS}))
GROUP BY ALL HAVING coalesce(pace, callbacks, selling, sentiment) IS NOT NULL"""

KPI_ROLLUP = f"""
SELECT ['site', 'client', '', 'all'][grouping(client, site) + 1] AS grain, metric, client, site,
    {build_ratio_sql()}, count(DISTINCT expert_id) AS experts
FROM (SELECT * REPLACE (lower(metric) AS metric) FROM metric_facts
      WHERE metric_date {THIS_WEEK} AND metric IS NOT NULL)
GROUP BY metric, ROLLUP (client, site)"""

METRIC_CORRELATION = f"""
WITH ratios AS ({_EXPERT_RATIOS})
SELECT client, a.metric AS metric_a, b.metric AS metric_b, count(*) AS experts,
    CASE WHEN count(DISTINCT a.ratio) > 1 AND count(DISTINCT b.ratio) > 1
        THEN corr(a.ratio, b.ratio) END AS correlation
FROM ratios a JOIN ratios b USING (client, expert_id)
WHERE a.metric < b.metric GROUP BY ALL HAVING count(*) >= 3"""

_WEEKLY_COHORT_MEMBERS = f"""
SELECT client, expert_id, window_end, max(percentile) AS percentile
FROM ({ROLLING_COHORTS}) WHERE expert_id IS NOT NULL GROUP BY ALL"""

COHORT_CHURN = f"""
WITH members AS ({_WEEKLY_COHORT_MEMBERS}),
weeks AS (
    SELECT client, DATE '2026-02-20' + 7 * unnest(range(6))::INTEGER AS window_end
    FROM (SELECT DISTINCT client FROM members)),
moves AS (
    SELECT client, window_end, a.percentile IS NOT NULL AS now, b.percentile IS NOT NULL AS earlier
    FROM members a FULL JOIN (SELECT * REPLACE (window_end + 7 AS window_end) FROM members) b
        USING (client, expert_id, window_end))
SELECT client, window_end, count(*) FILTER (now AND NOT earlier) AS entered,
    count(*) FILTER (now AND earlier) AS stayed, count(*) FILTER (earlier AND NOT now) AS departed
FROM weeks LEFT JOIN moves USING (client, window_end) GROUP BY ALL"""

COHORT_STREAKS = f"""
WITH marked AS (
    SELECT *, lag(window_end) OVER (PARTITION BY client, expert_id ORDER BY window_end)
        IS DISTINCT FROM window_end - 7 AS begins
    FROM ({_WEEKLY_COHORT_MEMBERS})),
numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY client, expert_id ORDER BY window_end) AS streak
    FROM marked)
SELECT client, expert_id, min(window_end) AS first_week, max(window_end) AS last_week,
    count(*) AS weeks, max(percentile) AS peak_percentile,
    max(window_end) = DATE '2026-03-27' AS ongoing
FROM numbered GROUP BY client, expert_id, streak HAVING count(*) >= 3"""

COHORT_BEFORE_AFTER = f"""
WITH population AS (
    SELECT client, expert_id, bool_or(percentile >= 0.75) AS in_cohort
    FROM ({RANKED_ROWS}) WHERE lower(metric) = 'resolution time' GROUP BY ALL),
periods AS (
    SELECT client, expert_id, metric_date > {END} AS later,
        sum(coalesce(numerator, 0)) AS num, sum(coalesce(denominator, 0)) AS den
    FROM metric_facts
    WHERE lower(metric) = 'resolution time'
        AND metric_date BETWEEN DATE '2026-02-27' AND DATE '2026-03-27'
    GROUP BY ALL HAVING den >= 10)
SELECT client, in_cohort, count(*) AS experts, sum(b.num) / sum(b.den) AS before_ratio,
    sum(a.num) / sum(a.den) AS after_ratio
FROM population JOIN periods b USING (client, expert_id) JOIN periods a USING (client, expert_id)
WHERE a.later AND NOT b.later GROUP BY ALL"""

BEHAVIOUR_GAPS = f"""
SELECT expert_id, behaviour, count(*) AS calls, sum(flag)::BIGINT AS shown,
    sum(flag) / count(*) AS shown_share,
    row_number() OVER (PARTITION BY expert_id ORDER BY sum(flag), behaviour)::INTEGER AS gap_rank
FROM (
    SELECT expert_id, unnest({SCORED_BEHAVIOURS}) AS behaviour, unnest([{", ".join(SCORED_BEHAVIOURS)}]) AS flag
    FROM ({build_call_records_sql(ONE_WINDOW)}) WHERE opportunity = 1 AND expert_id IS NOT NULL)
GROUP BY expert_id, behaviour"""

EXPERT_DAY_SUMMARY = f"""
WITH days AS (
    SELECT expert_id, call_date, count(*) AS calls, sum(legs)::BIGINT AS legs,
        sum(total_sec)::BIGINT AS total_sec, sum(opportunity)::BIGINT AS opportunities,
        sum(sale)::BIGINT AS sold, sum(behaviours)::BIGINT AS behaviours
    FROM ({STITCH_CALLS}) WHERE expert_id IS NOT NULL GROUP BY expert_id, call_date)
SELECT *,
    (SELECT sum(e.sold) / nullif(sum(e.opportunities), 0) FROM days e
     WHERE e.expert_id = d.expert_id AND e.call_date BETWEEN d.call_date - 6 AND d.call_date)
        AS conversion_7d
FROM days d"""

CONTACT_JOURNEYS = """
WITH RECURSIVE
links(a, b) AS (
    SELECT outbound_reservation_id, inbound_reservation_id FROM outbound_legs
    UNION SELECT inbound_reservation_id, outbound_reservation_id FROM outbound_legs
    UNION SELECT x.reservation_id, y.reservation_id
    FROM call_segments x JOIN call_segments y USING (interaction_id)),
calls(id) AS (SELECT reservation_id FROM call_segments UNION SELECT a FROM links),
reach(id, other) AS (
    SELECT id, id FROM calls WHERE id IS NOT NULL
    UNION SELECT id, b FROM reach JOIN links ON other = a WHERE b IS NOT NULL)
SELECT id AS reservation_id, min(other) AS journey_id, count(*) AS journey_calls
FROM reach GROUP BY id"""

FOLLOW_UP_ROOTS = """
WITH RECURSIVE
steps(leg, parent) AS (
    SELECT DISTINCT outbound_reservation_id, inbound_reservation_id FROM outbound_legs
    WHERE outbound_reservation_id IS NOT NULL),
walks(leg, reached, path) AS (
    SELECT leg, parent, [parent] FROM steps
    UNION ALL
    SELECT w.leg, s.parent, list_append(w.path, s.parent)
    FROM walks w JOIN steps s ON w.reached = s.leg WHERE NOT list_contains(w.path, s.parent)),
nearest AS (
    SELECT leg, reached, len(path) AS hops FROM walks
    WHERE reached IN (SELECT reservation_id FROM call_segments)
    QUALIFY row_number() OVER (PARTITION BY leg ORDER BY len(path), reached) = 1)
SELECT leg AS outbound_reservation_id, reached AS root_id, hops::INTEGER AS hops
FROM (SELECT DISTINCT leg FROM steps) LEFT JOIN nearest USING (leg)"""

_TRIM_PASSES = ", ".join(
    f"""pass_{n} AS MATERIALIZED (
    SELECT expert_id, metric, client, site, calc, {n} AS trim_round,
        if(calc > avg(calc) OVER peers, 'high', 'low') AS side,
        count(*) OVER peers >= 3 AND abs(calc - avg(calc) OVER peers)
            > 3 * stddev_samp(calc) OVER peers + 1e-9 AS removed
    FROM pass_{n - 1} WHERE NOT removed WINDOW peers AS (PARTITION BY client, lower(metric)))"""
    for n in range(1, 21)
)

ITERATIVE_OUTLIER_TRIM = f"""
WITH pass_0 AS (SELECT *, false AS removed FROM ({RANKED_ROWS})), {_TRIM_PASSES}
SELECT * EXCLUDE (removed)
FROM ({" UNION ALL ".join(f"SELECT * FROM pass_{n}" for n in range(1, 21))}) WHERE removed"""

_DAY_ADJUSTMENT_PASSES = ", ".join(
    f"""levels_{n} AS MATERIALIZED (
    SELECT client, expert_id, sum(weight)::BIGINT AS den,
        sum(weight * (value - effect)) / sum(weight) AS level
    FROM cells JOIN effects_{n - 1} USING (client, metric_date) GROUP BY ALL),
effects_{n} AS MATERIALIZED (
    SELECT client, metric_date, sum(weight * (value - level)) / sum(weight) AS effect
    FROM cells JOIN levels_{n} USING (client, expert_id) GROUP BY ALL)"""
    for n in range(1, 11)
)

DAY_ADJUSTED_METRIC = f"""
WITH cells AS MATERIALIZED (
    SELECT client, expert_id, metric_date, sum(denominator) AS weight,
        sum(numerator) / sum(denominator) AS value
    FROM metric_facts
    WHERE lower(metric) = 'talk time' AND expert_id IS NOT NULL AND client IS NOT NULL
        AND metric_date IS NOT NULL AND numerator IS NOT NULL AND denominator IS NOT NULL
    GROUP BY ALL HAVING weight > 0),
effects_0 AS (SELECT DISTINCT client, metric_date, 0::DOUBLE AS effect FROM cells),
{_DAY_ADJUSTMENT_PASSES}
SELECT client, expert_id, a.den, a.level AS raw_ratio, z.level AS adjusted_ratio
FROM levels_1 a JOIN levels_10 z USING (client, expert_id)"""
