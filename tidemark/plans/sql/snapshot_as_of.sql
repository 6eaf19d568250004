SELECT entity_name, record_id, owner_id, owner_name, created_time_utc, modified_time_utc,
    payload_json, arrival_no
FROM sequences
WHERE arrival_no IS NULL OR fetched_at <= TIMESTAMP '2024-03-08 12:00:00'
QUALIFY row_number() OVER (PARTITION BY entity_name, record_id ORDER BY place DESC) = 1
