SELECT arrival_no, record_id, full_name,
    CASE WHEN given_name IS NOT NULL THEN 'full_name' WHEN full_name IS NOT NULL THEN 'name' END
        AS name_field
FROM feed
WHERE entity_name = 'users' AND record_id IS NOT NULL
