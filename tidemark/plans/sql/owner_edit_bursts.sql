WITH edits AS (
    SELECT *, modified_time_utc
        - lag(modified_time_utc) OVER (PARTITION BY owner_id ORDER BY modified_time_utc) AS pause
    FROM (SELECT DISTINCT entity_name, record_id, owner_id, modified_time_utc FROM keyed_feed)
    WHERE owner_id IS NOT NULL AND modified_time_utc IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECOND)
        OVER (PARTITION BY owner_id ORDER BY modified_time_utc) AS burst_no
    FROM edits
)
SELECT owner_id, min(modified_time_utc) AS burst_start_utc, max(modified_time_utc) AS burst_end_utc,
    count(*) AS edit_count, count(DISTINCT (entity_name, record_id)) AS record_count
FROM numbered
GROUP BY owner_id, burst_no
