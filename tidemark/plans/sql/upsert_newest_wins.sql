SELECT entity_name, record_id, owner_id, owner_name, created_time_utc, modified_time_utc,
    payload_json, coalesce(last_synced_at_utc, TIMESTAMP '2024-03-16') AS last_synced_at_utc
FROM sequences
QUALIFY row_number() OVER (
    PARTITION BY entity_name, record_id ORDER BY modified_time_utc DESC NULLS LAST, place DESC) = 1
