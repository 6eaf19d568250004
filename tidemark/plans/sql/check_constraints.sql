WITH violations AS (
    SELECT entity_name, run_id,
        CASE WHEN payload_no IS NULL THEN 'unreadable' ELSE 'key_missing' END AS rule_name
    FROM feed WHERE record_id IS NULL
    UNION ALL
    SELECT entity_name, run_id, 'key_repeated' FROM feed WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_name, run_id, record_id) > 1
    UNION ALL
    SELECT entity_name, run_id, unnest(too_wide)[1] || '_width' FROM feed
)
SELECT entity_name, run_id, rule_name, count(*) AS violations,
    rule_name LIKE '%width' AS blocks_write
FROM violations
GROUP BY entity_name, run_id, rule_name
