SELECT deals.record_id, contact_id,
    CASE WHEN c.record_id IS NOT NULL THEN 'linked' WHEN contact_id IS NULL THEN 'none'
         ELSE 'dangling' END AS link_state,
    deals.owner_id AS deal_owner_id, c.owner_id AS contact_owner_id,
    deals.owner_id = c.owner_id AS same_owner
FROM deals LEFT JOIN contacts_raw AS c ON c.record_id = contact_id
