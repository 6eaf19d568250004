SELECT entity_name, arrival_no, keyed_feed.record_id, owner_id,
    CASE WHEN users_raw.record_id IS NOT NULL THEN 'inactive_owner'
         WHEN owner_id IS NULL THEN 'no_owner' ELSE 'unknown_owner' END AS reason,
    users_raw.status AS owner_status
FROM keyed_feed LEFT JOIN users_raw ON users_raw.record_id = owner_id
WHERE lower(users_raw.status) IS DISTINCT FROM 'active'
