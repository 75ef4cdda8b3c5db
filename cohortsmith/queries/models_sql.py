"""DuckDB reference SQL for the rate shrinkage model, which has a closed-form solution."""

from cohortsmith.queries.standard_sql import THIS_WEEK

SHRUNK_RATES = f"""
WITH rates AS (
    SELECT client, lower(metric) AS metric, expert_id, sum(numerator)::BIGINT AS num,
        sum(denominator)::BIGINT AS den
    FROM metric_facts
    WHERE lower(metric) IN ('callback rate', 'cancellation rate', 'sales rate')
        AND metric_date {THIS_WEEK} AND expert_id IS NOT NULL AND client IS NOT NULL
        AND numerator IS NOT NULL AND denominator IS NOT NULL
    GROUP BY ALL HAVING den >= 1 AND num BETWEEN 0 AND den),
means AS (SELECT client, metric, sum(num) / sum(den) AS m FROM rates GROUP BY ALL),
priors AS (
    SELECT client, metric, m,
        (sum(den * (num / den - m) ^ 2) - count(*) * m * (1 - m)) / sum(den) AS v,
        if(v <= 0, 1000, least(greatest(m * (1 - m) / v - 1, 1), 1000)) AS strength
    FROM rates JOIN means USING (client, metric) GROUP BY client, metric, m)
SELECT rates.*, m AS prior_mean, strength AS prior_strength,
    (num + strength * m) / (den + strength) AS shrunk_rate
FROM rates JOIN priors USING (client, metric)"""
