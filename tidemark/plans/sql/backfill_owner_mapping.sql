WITH tables AS (SELECT * FROM loaded WHERE origin = 'pages')
SELECT pairs.owner_id, coalesce(full_name, pairs.owner_name) AS owner_name, email
FROM (SELECT DISTINCT owner_id, owner_name FROM tables WHERE entity_name <> 'users') AS pairs
LEFT JOIN tables ON entity_name = 'users' AND record_id = pairs.owner_id
WHERE pairs.owner_id IS NOT NULL
