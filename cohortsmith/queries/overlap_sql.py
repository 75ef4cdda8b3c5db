"""DuckDB reference SQL for the overlap of three cohorts."""

from cohortsmith.queries.standard_sql import RANKED_ROWS

_MEMBERS_CTE = f"""
WITH cohorts(position, name, metric_key) AS (
    VALUES (1, 'talk', 'talk time'), (2, 'callback', 'callback rate'), (3, 'hold', 'hold time')),
selected AS (
    SELECT * FROM ({RANKED_ROWS}) JOIN cohorts ON lower(metric) = metric_key
    WHERE percentile >= 0.75),
members AS (
    SELECT DISTINCT position, name, expert_id FROM selected WHERE expert_id IS NOT NULL)"""

OVERLAP_MEMBERSHIP_SUMMARY = f"""{_MEMBERS_CTE}
SELECT expert_id, count(*) AS total_files, list(name ORDER BY position) AS files_list,
    row_number() OVER (ORDER BY count(*) DESC, expert_id) AS sort_pos
FROM members GROUP BY expert_id"""

OVERLAP_PAIRWISE = f"""{_MEMBERS_CTE},
pairs AS (SELECT name AS cohort_a, unnest(['talk', 'callback', 'hold']) AS cohort_b FROM cohorts)
SELECT cohort_a, cohort_b,
    (SELECT count(*) FROM members a JOIN members b USING (expert_id)
     WHERE a.name = cohort_a AND b.name = cohort_b) AS shared
FROM pairs"""

OVERLAP_PRESENCE_MATRIX = f"""{_MEMBERS_CTE}
SELECT expert_id, bool_or(name = 'talk') AS talk, bool_or(name = 'callback') AS callback,
    bool_or(name = 'hold') AS hold
FROM members GROUP BY expert_id"""

READ_COHORT = f"{_MEMBERS_CTE} SELECT name AS cohort, expert_id, site FROM selected"

DISTINCT_MEMBERS = f"{_MEMBERS_CTE} SELECT DISTINCT expert_id FROM members"
