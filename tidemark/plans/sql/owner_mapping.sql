SELECT owner_id, coalesce(full_name, owner_name) AS owner_name, email
FROM (SELECT DISTINCT owner_id, owner_name FROM stored WHERE owner_id IS NOT NULL)
LEFT JOIN users_raw ON record_id = owner_id
