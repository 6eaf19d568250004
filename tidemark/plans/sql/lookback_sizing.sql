WITH offers AS (
    SELECT entity_name, lookback_minutes, arrival_no,
        coalesce(modified_time_utc >= bound, true) AS fetched,
        modified_time_utc::VARCHAR || '/' || record_id AS version
    FROM bounds LEFT JOIN record_feed USING (entity_name, run_id)
)
SELECT entity_name, lookback_minutes,
    count(arrival_no) FILTER (fetched) AS rows_fetched,
    count(arrival_no) FILTER (NOT fetched) AS rows_missed,
    count(DISTINCT version) - count(DISTINCT version) FILTER (fetched) AS versions_lost,
    count(version) FILTER (fetched) - count(DISTINCT version) FILTER (fetched) AS repeat_reads
FROM (SELECT DISTINCT entity_name, lookback_minutes FROM marks_before)
LEFT JOIN offers USING (entity_name, lookback_minutes)
GROUP BY ALL
