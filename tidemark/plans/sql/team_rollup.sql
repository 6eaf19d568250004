SELECT superior_id AS record_id, count(DISTINCT superiors.record_id) AS team_size,
    count(*) FILTER (entity_name = 'contacts') AS team_contacts,
    count(*) FILTER (entity_name = 'deals') AS team_deals
FROM superiors LEFT JOIN stored ON owner_id = superiors.record_id
GROUP BY superior_id
