WITH changes AS (SELECT * FROM loaded WHERE origin = 'feed' AND entity_name = 'deals')
SELECT record_id, owner_id, owner_name, created_time_utc, modified_time_utc,
    payload_json, last_synced_at_utc
FROM changes
UNION ALL
SELECT * FROM deals_raw ANTI JOIN changes USING (record_id)
