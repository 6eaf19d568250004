WITH full_runs AS (
    SELECT 'users' AS entity_name, max(run_id) AS full_run_id FROM user_feed
    UNION ALL
    SELECT 'deals', max(run_id) FROM deal_feed JOIN runs USING (run_id) WHERE force_full
),
seen AS (
    SELECT entity_name, record_id, max(run_id) AS last_seen_run_id
    FROM feed WHERE record_id IS NOT NULL GROUP BY ALL
)
SELECT entity_name, record_id, full_run_id, last_seen_run_id, payload_json IS NOT NULL AS is_stored
FROM seen FULL JOIN all_stored USING (entity_name, record_id) JOIN full_runs USING (entity_name)
WHERE full_run_id IS NOT NULL AND coalesce(last_seen_run_id < full_run_id, true)
