SELECT entity_name, record_id, arrival_no,
    CASE WHEN s.payload_json IS NULL THEN 'insert' ELSE 'update' END AS merge_action,
    merge_action = 'update' AND a.owner_id IS DISTINCT FROM s.owner_id AS owner_changed,
    coalesce(a.modified_time_utc < s.modified_time_utc, false) AS goes_back
FROM last_arrivals AS a LEFT JOIN stored AS s USING (entity_name, record_id)
WHERE entity_name <> 'users'
