-- Each member's rate at all sites, beside that of the whole cohort. `calc` is the difference.
-- Parameters: metric (in lower case), client, date_start, date_end.
WITH sums AS (
    SELECT expert_id, sum(coalesce(numerator, 0)) AS num, sum(coalesce(denominator, 0)) AS den
    FROM {metric_facts}
    WHERE lower(metric) = :metric AND client = :client
        AND metric_date BETWEEN :date_start AND :date_end
    GROUP BY expert_id
),
members AS (
    SELECT * FROM sums LEFT SEMI JOIN {cohort} USING (expert_id)
),
rates AS (
    SELECT *, CASE WHEN den > 0 THEN double(num) / den END AS rate,
        (SELECT CASE WHEN sum(den) > 0 THEN double(sum(num)) / sum(den) END FROM members)
            AS cohort_rate
    FROM members
)
SELECT *, rate - cohort_rate AS calc FROM rates
