SELECT 'contacts_raw' AS object_name, count(*) AS row_count FROM contacts_raw
UNION ALL SELECT 'deals_raw', count(*) FROM deals_raw
UNION ALL SELECT 'users_raw', count(*) FROM users_raw
UNION ALL SELECT 'sync_state', count(*) FROM sync_state
UNION ALL SELECT 'vw_owner_mapping', count(owner_id)
FROM (SELECT DISTINCT owner_id, owner_name FROM stored)
