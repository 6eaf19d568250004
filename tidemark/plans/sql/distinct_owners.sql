SELECT owner_id, owner_name,
    count(*) FILTER (entity_name = 'contacts') AS contact_count,
    count(*) FILTER (entity_name = 'deals') AS deal_count,
    count(*) OVER (PARTITION BY owner_id) AS names_for_id
FROM stored
WHERE owner_id IS NOT NULL
GROUP BY owner_id, owner_name
