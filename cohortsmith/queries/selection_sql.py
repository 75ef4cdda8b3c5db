"""DuckDB SQL equivalents of the ranking, eligibility and selection queries."""

from cohortsmith.queries.standard_sql import (
    ALL_METRICS,
    NOT_TRAINING,
    RANKED_ROWS,
    build_kpi_sql,
    percentile,
    build_programme_kpi_sql,
    ranked,
)

PERCENTILE_RANK = RANKED_ROWS

SELECT_BOTH_TAILS = f"""
SELECT * FROM ({RANKED_ROWS}) WHERE percentile >= 0.9 OR percentile <= 1::DOUBLE - 0.9::DOUBLE"""

ELIGIBILITY_FILTER = f"""
SELECT * FROM ({build_kpi_sql("lower(metric) = 'talk time' AND client IS NOT NULL")})
WHERE NOT coalesce(regexp_matches(lower(site), 'trn|zürn|[.]|^corv|dal$'), false)
    AND metric = 'Talk Time' AND site IS DISTINCT FROM 'remote'
    AND den > 0 AND num >= 2000 AND calc < 900 AND den <= 400"""

ORDER_COHORT = f"""
SELECT row_number() OVER (ORDER BY percentile, expert_id, metric, site) AS sort_pos, *
FROM ({ranked(build_programme_kpi_sql("sales rate"), "den >= 1")}) WHERE percentile <= 0.95"""

SITE_COHORTS = f"""
SELECT *, count(*) OVER (PARTITION BY client, site) AS peers,
    {percentile("calc", "client, site")} AS percentile
FROM ({build_kpi_sql("lower(metric) = 'callback rate' AND client IS NOT NULL")})
WHERE den >= 10 AND site IS NOT NULL AND {NOT_TRAINING}
QUALIFY percentile >= 0.75"""

SITE_REPRESENTATION = f"""
SELECT *, ranked * sum(selected) OVER peers / sum(ranked) OVER peers AS expected,
    (selected - expected) / nullif(sqrt(expected * (1 - expected / ranked)
        * (sum(ranked) OVER peers - ranked) / nullif(sum(ranked) OVER peers - 1, 0)), 0) AS z_score
FROM (
    SELECT client, lower(metric) AS metric, site, count(*) AS ranked,
        count(*) FILTER (percentile >= 0.75) AS selected
    FROM ({RANKED_ROWS}) GROUP BY ALL)
WINDOW peers AS (PARTITION BY client, metric)"""

_RANKED_BY_DENOMINATOR_LIMIT = ranked(
    f"SELECT *, unnest([1, 10, 50, 100]) AS denominator_limit FROM ({ALL_METRICS})",
    f"den >= denominator_limit AND {NOT_TRAINING}",
    "client, lower(metric), denominator_limit",
)

LIMIT_SWEEP = f"""
SELECT client, lower(metric) AS metric, denominator_limit, cut, count(*) AS ranked,
    count(*) FILTER (percentile >= cut) AS selected,
    min(calc) FILTER (percentile >= cut) AS entry_calc
FROM (SELECT *, unnest([0.5, 0.66, 0.75, 0.8, 0.9, 0.95]::DOUBLE[]) AS cut
      FROM ({_RANKED_BY_DENOMINATOR_LIMIT}))
GROUP BY ALL"""
