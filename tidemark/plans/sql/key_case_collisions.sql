SELECT entity_name, record_id, rtrim(lower(record_id), ' ') AS folded_key,
    count(*) OVER (PARTITION BY entity_name, folded_key) AS spellings,
    all_stored.payload_json IS NOT NULL AS is_stored
FROM last_arrivals FULL JOIN all_stored USING (entity_name, record_id)
QUALIFY spellings > 1
