-- The share of each expert's dialled numbers that went to the hotline.
-- Parameters: client, date_start, date_end, hotline.
-- Both tables are counted per call first, so a call with many rows in each costs no more.
WITH dials AS (
    SELECT reservation_id, count_if(dialed_number = :hotline) AS to_hotline, count(*) AS numbers
    FROM {call_transfers}
    WHERE event_date BETWEEN :date_start AND :date_end AND dialed_number IS NOT NULL
    GROUP BY reservation_id
),
tags AS (
    SELECT reservation_id, expert_id, count(*) AS copies
    FROM {call_tags}
    WHERE client = :client AND reservation_id IS NOT NULL
    GROUP BY reservation_id, expert_id
),
sums AS (
    SELECT expert_id, sum(to_hotline * copies) AS num, sum(numbers * copies) AS den
    FROM tags JOIN dials ON tags.reservation_id <=> dials.reservation_id
    GROUP BY expert_id
)
SELECT expert_id, num, den, floor(num / den * 1000D + 0.5D) / 1000D AS calc
FROM sums
