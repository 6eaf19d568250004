WITH changes AS (SELECT * FROM loaded WHERE origin = 'pages' AND entity_name = 'users')
SELECT record_id, full_name, email, status, payload_json, last_synced_at_utc FROM changes
UNION ALL
SELECT * FROM users_raw ANTI JOIN changes USING (record_id)
