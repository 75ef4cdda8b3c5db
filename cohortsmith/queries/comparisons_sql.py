"""DuckDB reference SQL for the comparison and enrichment queries."""

from cohortsmith.queries.jobs_sql import JOB_PERCENTILE, JOB_THRESHOLD
from cohortsmith.queries.metrics_sql import TRANSFER_DURATION
from cohortsmith.queries.standard_sql import percentile, build_programme_kpi_sql

RESTRICT_TO_COHORT = f"""
SELECT * FROM call_tags WHERE expert_id IN (SELECT expert_id FROM ({JOB_PERCENTILE}))"""

_JOINS = {"left": "LEFT", "inner": "INNER", "right": "RIGHT", "outer": "FULL"}

ATTACH_COMPARISON = f"""
WITH cohort AS ({JOB_THRESHOLD}),
holds AS (SELECT * FROM ({build_programme_kpi_sql("hold time")}) SEMI JOIN cohort USING (expert_id))
""" + " UNION ALL ".join(
    f"""
SELECT '{kind}' AS join_kind, coalesce(c.expert_id, h.expert_id) AS expert_id,
    coalesce(c.site, h.site) AS site, c.metric, c.calc, h.metric AS hold__metric,
    h.num AS hold__num, h.den AS hold__den, h.calc AS hold__calc
FROM cohort c {join} JOIN holds h
    ON c.expert_id = h.expert_id AND c.site IS NOT DISTINCT FROM h.site"""
    for kind, join in _JOINS.items()
)

CHAINED_COMPARISONS = f"""
WITH first_join AS (
    SELECT expert_id, m.metric, m.site, m.calc, p.metric AS promoter__metric,
        p.site AS promoter__site, p.den AS promoter__den, p.calc AS promoter__calc
    FROM ({JOB_THRESHOLD}) m LEFT JOIN ({build_programme_kpi_sql("promoter score")}) p USING (expert_id)),
detractors AS (
    SELECT expert_id FROM first_join WHERE promoter__den >= 1
    QUALIFY {percentile("promoter__calc")} <= 0.5)
SELECT f.*, coalesce(expert_id IN (SELECT * FROM detractors), false) AS promoter__is_outlier,
    c.metric AS callback__metric, c.site AS callback__site, c.den AS callback__den,
    c.calc AS callback__calc,
    coalesce(bool_or(c.den >= 10 AND c.calc >= 0.15) OVER (PARTITION BY expert_id), false)
        AS callback__is_outlier
FROM first_join f LEFT JOIN ({build_programme_kpi_sql("callback rate")}) c USING (expert_id)"""

FLAG_DISTRIBUTION = f"""
SELECT comparison, is_outlier, count(*) AS row_count
FROM (
    SELECT unnest(['promoter', 'callback']) AS comparison,
        unnest([promoter__is_outlier, callback__is_outlier]) AS is_outlier
    FROM ({CHAINED_COMPARISONS}))
GROUP BY ALL"""

PROMOTE_AND_ENRICH = f"""
SELECT expert_id, m.metric, m.site, h.metric AS hold__metric, h.site AS hold__site,
    h.num, h.den, h.calc, t.calc AS handover_sec, t.num AS num__enr, t.den AS den__enr
FROM ({JOB_THRESHOLD}) m
LEFT JOIN ({build_programme_kpi_sql("hold time")}) h USING (expert_id)
LEFT JOIN ({TRANSFER_DURATION}) t USING (expert_id)"""
