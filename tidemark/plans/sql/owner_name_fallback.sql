SELECT owner_id, name_on_record, coalesce(full_name, name_on_record) AS owner_name,
    CASE WHEN full_name IS NOT NULL THEN 'user' WHEN name_on_record IS NOT NULL THEN 'record' END
        AS name_source
FROM (SELECT DISTINCT owner_id, owner_name AS name_on_record FROM stored WHERE owner_id IS NOT NULL)
LEFT JOIN users_raw ON record_id = owner_id
