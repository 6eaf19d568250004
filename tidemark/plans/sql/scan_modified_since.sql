WITH limits AS (
    SELECT entity_name, date_trunc('second', last_modified_time_utc - INTERVAL 5 MINUTE) AS bound
    FROM sync_state
)
SELECT entity_name, arrival_no, record_id, modified_time_utc,
    strftime(bound, '%Y-%m-%dT%H:%M:%S+00:00') AS modified_since
FROM record_feed LEFT JOIN limits USING (entity_name)
WHERE bound IS NULL OR modified_time_utc IS NULL OR modified_time_utc >= bound
