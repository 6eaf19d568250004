SELECT entity_name, last_modified_time_utc AS mark_utc, count(*) AS stored_rows,
    max(modified_time_utc) AS latest_stored_utc,
    count(*) FILTER (modified_time_utc > last_modified_time_utc) AS rows_after_mark
FROM stored LEFT JOIN sync_state USING (entity_name)
GROUP BY entity_name, last_modified_time_utc
