SELECT owner_id, owner_name, record_id IS NOT NULL AS is_known_user, full_name, email, status
FROM (SELECT DISTINCT owner_id, owner_name FROM stored WHERE owner_id IS NOT NULL)
LEFT JOIN users_raw ON record_id = owner_id
