WITH states AS (
    SELECT entity_name, record_id,
        max(arrival_no) AS full_arrival_no,
        arg_max(payload_json, arrival_no) AS full_payload,
        max(arrival_no)
            FILTER (coalesce(modified_time_utc >= bound, true)) AS incremental_arrival_no,
        arg_max(payload_json, arrival_no)
            FILTER (coalesce(modified_time_utc >= bound, true)) AS fetched_payload
    FROM keyed_feed JOIN bounds USING (entity_name, run_id)
    WHERE lookback_minutes = 5
    GROUP BY ALL
)
SELECT entity_name, record_id,
    CASE WHEN coalesce(fetched_payload, stored.payload_json) IS NULL THEN 'missing'
         ELSE 'differs' END AS drift,
    full_arrival_no, incremental_arrival_no
FROM states
LEFT JOIN stored USING (entity_name, record_id)
JOIN contents AS whole ON whole.payload_json = full_payload
LEFT JOIN contents AS kept ON kept.payload_json = coalesce(fetched_payload, stored.payload_json)
WHERE whole.content IS DISTINCT FROM kept.content
