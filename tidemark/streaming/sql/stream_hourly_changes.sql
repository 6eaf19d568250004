SELECT entity_name, date_trunc('hour', modified_time_utc) AS hour_start_utc,
    count(*) AS row_count, count(DISTINCT record_id) AS record_count,
    count(*) FILTER (fetched_at > modified_time_utc + INTERVAL 24 HOUR) AS late_rows
FROM keyed_feed
WHERE modified_time_utc IS NOT NULL
GROUP BY ALL
