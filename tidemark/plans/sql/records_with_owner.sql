SELECT entity_name, stored.record_id, owner_id, coalesce(full_name, owner_name) AS owner_name,
    email AS owner_email, status AS owner_status, modified_time_utc
FROM stored LEFT JOIN users_raw ON users_raw.record_id = owner_id
