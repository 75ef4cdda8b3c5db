-- The recording of each member's longest transfer, and its rank among those of the cohort.
-- Parameters: client, business_unit, date_start, date_end, min_outdial_seconds.
-- Lengths are whole seconds, so only the dials of a call's first three seconds can win. Ranks are
-- counted over the distinct lengths, not over the members.
WITH dials AS (
    SELECT reservation_id, outdial_segstart, max(event_date) AS event_date,
        dense_rank() OVER (
            PARTITION BY reservation_id
            ORDER BY bigint(outdial_segstart - TIMESTAMP_NTZ '1970-01-01')
        ) AS turn
    FROM {call_transfers}
    WHERE outdial_type = 'client' AND disposition = 'transfer'
        AND event_date BETWEEN :date_start AND :date_end
        AND reservation_id IS NOT NULL AND outdial_segstart IS NOT NULL
    GROUP BY reservation_id, outdial_segstart
),
tags AS (
    SELECT reservation_id, expert_id, recording_link, segstop
    FROM {call_tags} AS tag LEFT SEMI JOIN {cohort} AS member ON tag.expert_id <=> member.expert_id
    WHERE client = :client AND business_unit = :business_unit AND recording_link IS NOT NULL
),
handovers AS (
    SELECT expert_id, recording_link, event_date, outdial_segstart,
        bigint(segstop - outdial_segstart) AS length_sec
    FROM tags JOIN dials ON tags.reservation_id <=> dials.reservation_id AND turn <= 3
),
longest AS (
    SELECT expert_id, recording_link, length_sec
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY expert_id
            ORDER BY length_sec DESC, event_date DESC, outdial_segstart DESC, recording_link
        ) AS place
        FROM handovers
        WHERE length_sec >= :min_outdial_seconds
    )
    WHERE place = 1
),
ranks AS (
    SELECT length_sec, 1 + sum(count(*)) OVER (ORDER BY length_sec DESC) - count(*) AS example_rank
    FROM longest
    GROUP BY length_sec
)
SELECT expert_id, recording_link, example_rank FROM longest JOIN ranks USING (length_sec)
