SELECT pairs.owner_id, coalesce(full_name, pairs.owner_name) AS owner_name, email
FROM (SELECT DISTINCT owner_id, owner_name FROM last_arrivals WHERE entity_name <> 'users') AS pairs
LEFT JOIN last_arrivals ON entity_name = 'users' AND record_id = pairs.owner_id
WHERE pairs.owner_id IS NOT NULL
