SELECT entity_name, record_id, owner_id, owner_name, created_time_utc, modified_time_utc,
    payload_json, coalesce(fetched_at, last_synced_at_utc) AS last_synced_at_utc
FROM sequences
WHERE over_wide IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY entity_name, record_id ORDER BY place DESC) = 1
