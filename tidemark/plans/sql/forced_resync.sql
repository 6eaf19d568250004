WITH offered AS (SELECT * FROM accepted WHERE origin = 'pages'),
keys AS (
    SELECT entity_name, changes.origin IS NOT NULL AS delivered,
        all_stored.payload_json IS NOT NULL AS was_stored
    FROM (SELECT * FROM loaded WHERE origin = 'pages') AS changes
    FULL JOIN all_stored USING (entity_name, record_id)
)
SELECT e.entity_name,
    (SELECT count(*) FROM rejected_batches
     WHERE origin = 'pages' AND entity_name = e.entity_name) AS batches_rejected,
    (SELECT count(*) FROM offered WHERE entity_name = e.entity_name) AS rows_upserted,
    count(*) FILTER (delivered AND NOT was_stored) AS keys_inserted,
    count(*) FILTER (delivered AND was_stored) AS keys_updated,
    count(*) FILTER (NOT delivered) AS keys_untouched,
    last_modified_time_utc AS old_mark_utc,
    coalesce(
        (SELECT max(modified_time_utc) FROM offered
         WHERE entity_name = e.entity_name AND entity_name <> 'users'),
        last_modified_time_utc) AS new_mark_utc
FROM entities AS e
LEFT JOIN keys ON keys.entity_name = e.entity_name
LEFT JOIN sync_state ON sync_state.entity_name = e.entity_name AND e.entity_name <> 'users'
GROUP BY e.entity_name, last_modified_time_utc
