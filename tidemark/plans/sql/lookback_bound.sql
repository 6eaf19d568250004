SELECT entity_name, run_id, max(modified_time_utc) AS batch_mark_utc,
    batch_mark_utc - INTERVAL 5 MINUTE AS next_from_utc,
    strftime(next_from_utc, '%Y-%m-%dT%H:%M:%S+00:00') AS next_modified_since
FROM record_feed
GROUP BY entity_name, run_id
