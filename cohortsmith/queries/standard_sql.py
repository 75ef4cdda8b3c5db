"""Shared DuckDB SQL fragments, written for readability rather than performance."""

START = "DATE '2026-02-27'"
END = "DATE '2026-03-13'"
THIS_WEEK = f"BETWEEN {START} AND {END}"
ONE_WINDOW = f"SELECT {START} AS window_start, {END} AS window_end"

NOT_TRAINING = "NOT coalesce(contains(lower(site), 'trn'), false)"


def calc(num: str = "num", den: str = "den", factor: int = 1000) -> str:
    """Build SQL for a double-precision ratio, rounded half away from zero, or 0 if undefined."""
    ratio_expr = f"(({num})::DOUBLE / nullif({den}, 0)::DOUBLE)"
    return f"coalesce(sign({ratio_expr}) * floor(abs({ratio_expr}) * {factor} + 0.5) / {factor}, 0)"


def build_ratio_sql(num: str = "numerator", den: str = "denominator") -> str:
    """Build the `num, den, calc` select list for a ratio of sums."""
    num, den = f"sum({num})", f"sum({den})"
    return f"{num}::BIGINT AS num, {den}::BIGINT AS den, {calc(num, den)} AS calc"


def percentile(value: str = "calc", by: str = "NULL") -> str:
    """Build SQL for the average ascending rank of `value` within `by`, divided by partition size."""
    return f"""((rank() OVER (PARTITION BY {by} ORDER BY {value})
        + (count(*) OVER (PARTITION BY {by}, {value}) - 1) / 2)
        / count(*) OVER (PARTITION BY {by}))"""


def build_duration_sql(start: str, stop: str) -> str:
    """Build SQL for the seconds between two timestamps, truncated toward zero."""
    return f"trunc((epoch_us({stop}) - epoch_us({start})) / 1e6)::BIGINT"


def build_week_end_sql(date_expr: str) -> str:
    """Build SQL for the Friday on or after `date_expr`."""
    return f"({date_expr} + ((12 - isodow({date_expr})) % 7)::INTEGER)"


def build_canonical_id_sql(id_expr: str) -> str:
    """Build SQL that strips leading zeros from a numeric ID. Non-numeric IDs become null."""
    stripped_expr = f"coalesce(nullif(ltrim({id_expr}, '0'), ''), '0')"
    return f"CASE WHEN regexp_full_match({id_expr}, '[0-9]+') THEN {stripped_expr} END"


def build_kpi_sql(condition: str) -> str:
    """Build a query that aggregates this week's facts matching `condition` into KPI rows."""
    return f"""
SELECT expert_id, metric, client, site, {build_ratio_sql()}
FROM metric_facts
WHERE metric_date {THIS_WEEK} AND {condition}
GROUP BY expert_id, metric, client, site"""


def build_programme_kpi_sql(metric: str) -> str:
    """Build this week's KPI query for `metric` in the standard programme."""
    return build_kpi_sql(f"lower(metric) = '{metric}' AND client = 'SUP-Quelvo'")


def ranked(source_sql: str, condition: str, by: str = "NULL") -> str:
    """Build a query that filters `source_sql` on `condition` and adds percentile ranks within `by`."""
    return f"SELECT *, {percentile('calc', by)} AS percentile FROM ({source_sql}) WHERE {condition}"


ALL_METRICS = build_kpi_sql("metric IS NOT NULL AND client IS NOT NULL")
RANKED_ROWS = ranked(
    ALL_METRICS, f"den >= 10 AND {NOT_TRAINING}", "client, lower(metric)"
)

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"

TYPED_EVENTS = f"""
SELECT * EXCLUDE (instant), timezone('UTC', instant) AS event_time,
    timezone('America/Chicago', instant)::DATE AS local_date
FROM (
    SELECT feed, load_date, payload, payload['name'] AS event_name,
        payload['behaviour'] AS behaviour,
        coalesce(payload['reservation_id'], payload['session_id']) AS call_id,
        CASE WHEN regexp_full_match(payload['time'], '{_ISO_TIMESTAMP_PATTERN}')
            THEN try_cast(payload['time'] AS TIMESTAMPTZ) END AS instant
    FROM behaviour_events)"""

SCORED_BEHAVIOURS = "pitch devices rapport upcoming signup examples benefits price discover bridge".split()
BEHAVIOURS = [*SCORED_BEHAVIOURS, "celebrate", "concern"]
