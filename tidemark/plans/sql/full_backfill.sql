SELECT entity_name, record_id, owner_id, owner_name, created_time_utc, modified_time_utc,
    payload_json, last_synced_at_utc,
    (SELECT max(modified_time_utc) FROM accepted
     WHERE origin = 'pages' AND entity_name = loaded.entity_name) AS mark_utc
FROM loaded
WHERE origin = 'pages' AND entity_name <> 'users'
