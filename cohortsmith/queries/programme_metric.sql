-- One metric of the daily facts, per expert and site.
-- Parameters: metric (in lower case), client, date_start, date_end.
WITH sums AS (
    SELECT expert_id, metric, client, site, sum(numerator) AS num, sum(denominator) AS den
    FROM {metric_facts}
    WHERE lower(metric) = :metric AND client = :client
        AND metric_date BETWEEN :date_start AND :date_end
    GROUP BY expert_id, metric, client, site
),
ratios AS (
    SELECT *, try_divide(double(num), double(den)) AS ratio FROM sums
)
SELECT expert_id, metric, client, site, num, den,
    coalesce(sign(ratio) * floor(abs(ratio) * 1000D + 0.5D) / 1000D, 0D) AS calc
FROM ratios
