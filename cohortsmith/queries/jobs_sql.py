"""DuckDB reference SQL for the cohort produced by each standard job."""

from cohortsmith.queries import metrics_sql
from cohortsmith.queries.standard_sql import (
    NOT_TRAINING,
    ONE_WINDOW,
    START,
    THIS_WEEK,
    build_canonical_id_sql,
    percentile,
    build_programme_kpi_sql,
    ranked,
    build_ratio_sql,
)


def _labels(cohort_id: str, topic: str, report_name: str) -> str:
    return f"""'{cohort_id}' AS cohort, '{topic}' AS coaching_override,
        'https://reports.example.invalid/{report_name}' AS recording_link"""


def _eligible(metric: str, min_den: int) -> str:
    return f"SELECT * FROM ({build_programme_kpi_sql(metric)}) WHERE den >= {min_den} AND {NOT_TRAINING}"


def _ranked(metric: str, min_den: int) -> str:
    return ranked(_eligible(metric, min_den), "true")


def _promoted(
    members_sql: str, comparison_sql: str, prefix: str, dimensions: list[str]
) -> str:
    """Build SQL that joins members to comparison rows and makes the comparison metric primary."""
    columns = ", ".join(
        f"c.{c} AS {prefix}__{c}" for c in [*dimensions, "num", "den", "calc"]
    )
    return f"""
SELECT m.* RENAME (num AS primary__num, den AS primary__den, calc AS primary__calc), {columns},
    true AS {prefix}__is_outlier, c.num, c.den, c.calc
FROM ({members_sql}) m JOIN ({comparison_sql}) c ON m.expert_id = c.expert_id"""


def _with_low_adherence(members_sql: str) -> str:
    low_adherence_sql = f"SELECT * FROM ({metrics_sql.BEHAVIOUR_ADHERENCE}) WHERE den >= 1 AND calc <= 0.6"
    return _promoted(
        members_sql, low_adherence_sql, "adherence", ["client_code", "unit_code"]
    )


_KPI_DIMENSIONS = ["metric", "client", "site"]
_UNIT_DIMENSIONS = ["client", "business_unit"]

JOB_THRESHOLD = f"""
SELECT *, {_labels("29", "Pace", "pace")}
FROM ({_eligible("resolution time", 10)}) WHERE calc >= 2000"""

JOB_PERCENTILE = f"""
SELECT *, {_labels("29", "Retention", "retention")}
FROM ({_ranked("cancellation rate", 1)}) WHERE percentile >= 0.8"""

JOB_CATCH_ALL = f"""
SELECT *, {_labels("16", "General", "general")} FROM ({_ranked("resolution time", 10)})"""

_LOW_SENTIMENT = f"""
SELECT *, {_labels("13", "Trust", "trust")} FROM ({_eligible("sentiment", 3)}) WHERE calc <= 80"""

JOB_TWO_METRICS = f"""
SELECT *
FROM ({_promoted(_LOW_SENTIMENT, build_programme_kpi_sql("cancellation rate"), "cancel", _KPI_DIMENSIONS)})
QUALIFY bool_or(den >= 1 AND calc >= 0.5) OVER (PARTITION BY expert_id)"""

_SLOWER_HALF_MEMBERS = f"""
SELECT r.*, '12' AS cohort, 'Pace' AS coaching_override, e.recording_link
FROM ({_ranked("resolution time", 10)}) r LEFT JOIN ({metrics_sql.LONGEST_CALL}) e USING (expert_id)
WHERE percentile >= 0.5"""

JOB_TWO_STAGE_EXEMPLAR = f"""
WITH pairs AS (
    {_promoted(_SLOWER_HALF_MEMBERS, build_programme_kpi_sql("resolution time"), "second", _KPI_DIMENSIONS)})
SELECT * FROM pairs
WHERE expert_id IN (SELECT expert_id FROM pairs WHERE den >= 1 QUALIFY {percentile()} <= 0.5)"""

JOB_SINGLE_SITE = f"""
SELECT r.*, {_labels("6", "Callbacks", "callbacks")}, e.recording_link AS reference_link
FROM ({ranked(build_programme_kpi_sql("callback rate"), "den >= 10 AND site = 'Larkmere'")}) r
LEFT JOIN ({metrics_sql.LONGEST_TRANSFER}) e USING (expert_id)
WHERE percentile >= 0.75"""

JOB_HIGH_RESULT_LOW_ADHERENCE = _with_low_adherence(f"""
SELECT *, {_labels("16", "Checklist", "checklist")}
FROM ({_ranked("sales rate", 50)}) WHERE percentile >= 0.66""")

JOB_LOW_RESULT_LOW_ADHERENCE = _with_low_adherence(f"""
SELECT *, {_labels("16", "Selling", "selling")}
FROM ({_eligible("sales rate", 20)}) WHERE calc <= 0.04""")

JOB_ADHERENCE = f"""
SELECT expert_id, client_code, unit_code, NULL::VARCHAR AS site, num, den, calc,
    {_labels("1", "Checklist", "checklist")}
FROM ({metrics_sql.BEHAVIOUR_ADHERENCE}) WHERE den >= 100 AND calc <= 0.25"""

_WINDOW_ENDING_WEDNESDAY = (
    f"SELECT {START} AS window_start, DATE '2026-03-11' AS window_end"
)

JOB_TRANSFER_EXEMPLAR = f"""
SELECT expert_id, client, business_unit, NULL::VARCHAR AS site, num, den, calc, percentile,
    '5' AS cohort, 'Handover' AS coaching_override,
    if(length_sec >= 90, recording_link, NULL) AS recording_link
FROM ({ranked(metrics_sql.TRANSFER_DURATION, "den >= 5")})
LEFT JOIN ({metrics_sql.longest(metrics_sql.TAGGED_TRANSFERS, _WINDOW_ENDING_WEDNESDAY)})
    USING (expert_id, client, business_unit)
WHERE percentile >= 0.75"""

JOB_OVERRIDE_RATE = f"""
SELECT *, {_labels("12", "Overrides", "overrides")}
FROM ({ranked(metrics_sql.OVERRIDE_RATE, "den >= 10")}) WHERE percentile >= 0.75"""

_WEEKLY_OVERRIDES = ranked(
    metrics_sql.build_override_rates_sql(metrics_sql.THREE_WINDOWS),
    "client = 'Quelvo' AND business_unit = 'Mobility' AND den >= 10",
    by="window_end",
)

JOB_BACKFILL = f"""
SELECT * EXCLUDE (window_start, window_end)
    REPLACE ((12 + (window_end - DATE '2026-03-06') // 7)::VARCHAR AS cohort)
FROM (SELECT *, {_labels("12", "Overrides", "overrides")} FROM ({_WEEKLY_OVERRIDES}))
WHERE percentile >= 0.75"""

_HOTLINE_SHARES = f"""
SELECT expert_id, {build_ratio_sql("if(dialed_number = '555-0100', 1, 0)", "1")}
FROM call_transfers JOIN call_tags USING (reservation_id)
WHERE event_date {THIS_WEEK} AND dialed_number IS NOT NULL AND client = 'Quelvo'
GROUP BY expert_id"""

SQL_METRIC = (
    f"SELECT * FROM ({ranked(_HOTLINE_SHARES, 'den >= 5')}) WHERE percentile >= 0.75"
)

_WRAP_SHARES = f"""
SELECT {build_canonical_id_sql("answering_id")} AS expert_id,
    {build_ratio_sql("coalesce(wrap_sec, 0)", "coalesce(talk_sec, 0) + coalesce(wrap_sec, 0)")}
FROM call_segments WHERE direction = 'inbound' AND event_date {THIS_WEEK}
GROUP BY ALL"""

CUSTOM_METRIC = (
    f"SELECT * FROM ({ranked(_WRAP_SHARES, 'den >= 3600')}) WHERE percentile >= 0.9"
)

_ELIGIBLE_HOLDS = f"""
SELECT * FROM ({_eligible("hold time", 10)}) WHERE site IS DISTINCT FROM 'remote'"""

_LONG_HOLDS = f"""
SELECT *, {_labels("7", "Holds", "holds")}
FROM ({ranked(_ELIGIBLE_HOLDS, "true")}) WHERE percentile >= 0.5"""

COHORT_JOB = f"""
WITH pairs AS (
    {_promoted(_LONG_HOLDS, metrics_sql.TRANSFER_DURATION, "handover", _UNIT_DIMENSIONS)})
SELECT pairs.*, e.recording_link AS example_link
FROM pairs LEFT JOIN ({metrics_sql.LONGEST_TRANSFER}) e USING (expert_id)
WHERE expert_id IN (SELECT expert_id FROM pairs WHERE den >= 2 QUALIFY {percentile()} >= 0.5)"""


def _stage_counts_sql(
    job_no: int, job_name: str, output_prefix: str, *stage_queries: str
) -> str:
    count_exprs = ", ".join(
        f"(SELECT count(*) FROM ({query})) AS rows_{stage}"
        for stage, query in zip(("raw", "valid", "eligible", "out"), stage_queries)
    )
    return f"""
SELECT {job_no}::BIGINT AS job_no, '{job_name}' AS job_name, 'success' AS status, {count_exprs},
    '{output_prefix}_2026-03-12' AS output_name"""


_VALID_SHARES = f"SELECT * FROM ({_HOTLINE_SHARES}) WHERE den >= 5"
_HOTLINE_STAGES = (_HOTLINE_SHARES, _VALID_SHARES, _VALID_SHARES, SQL_METRIC)
_HOLDS = build_programme_kpi_sql("hold time")
_HOLD_STAGES = (
    _HOLDS,
    f"SELECT * FROM ({_HOLDS}) WHERE den >= 10",
    _ELIGIBLE_HOLDS,
    COHORT_JOB,
)

STAGE_COUNTS = f"""
{_stage_counts_sql(1, "long holds", "long_holds_cohort_7", *_HOLD_STAGES)}
UNION ALL {_stage_counts_sql(2, "hotline share", "hotline_share_cohort_3", *_HOTLINE_STAGES)}"""

_CALLBACK_RATE = (
    "if(sum(denominator) > 0, coalesce(sum(numerator), 0) / sum(denominator), NULL)"
)

TEMPLATE_JOB = f"""
WITH members AS (SELECT * FROM ({_ranked("transfer rate", 10)}) WHERE percentile >= 0.75),
callbacks AS (
    SELECT * FROM metric_facts
    WHERE lower(metric) = 'callback rate' AND client = 'SUP-Quelvo' AND metric_date {THIS_WEEK}
        AND expert_id IN (SELECT expert_id FROM members)),
kept AS (
    SELECT *, (SELECT {_CALLBACK_RATE} FROM callbacks) AS cohort_rate
    FROM members
    JOIN (SELECT expert_id, {_CALLBACK_RATE} AS callback_rate FROM callbacks GROUP BY ALL)
        USING (expert_id)
    WHERE callback_rate >= cohort_rate),
examples AS (
    SELECT expert_id, recording_link, rank() OVER (ORDER BY length_sec DESC) AS example_rank
    FROM ({metrics_sql.longest(metrics_sql.TAGGED_TRANSFERS, ONE_WINDOW)})
    WHERE client = 'Quelvo' AND business_unit = 'Support' AND length_sec >= 90
        AND expert_id IN (SELECT expert_id FROM kept))
SELECT * FROM kept LEFT JOIN examples USING (expert_id)"""
