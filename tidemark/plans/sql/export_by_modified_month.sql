SELECT entity_name, coalesce(strftime(modified_time_utc, '%Y-%m'), 'unknown') AS modified_month,
    count(*) AS row_count,
    min(modified_time_utc) AS first_modified_utc,
    max(modified_time_utc) AS last_modified_utc,
    sum(strlen(payload_json))::BIGINT AS payload_bytes
FROM stored
GROUP BY ALL
