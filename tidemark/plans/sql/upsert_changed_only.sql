WITH offers AS (
    SELECT a.*, TIMESTAMP '2024-03-16' AS last_synced_at_utc,
        CASE WHEN s.record_id IS NULL THEN 'inserted'
             WHEN sent.content = held.content THEN 'unchanged'
             ELSE 'updated' END AS outcome
    FROM last_arrivals AS a
    JOIN contents AS sent ON sent.payload_json = a.payload_json
    LEFT JOIN stored AS s ON s.entity_name = a.entity_name AND s.record_id = a.record_id
    LEFT JOIN contents AS held ON held.payload_json = s.payload_json
    WHERE a.entity_name <> 'users'
)
SELECT entity_name, record_id, owner_id, owner_name, created_time_utc, modified_time_utc,
    payload_json, last_synced_at_utc, outcome
FROM offers
WHERE outcome <> 'unchanged'
UNION ALL
SELECT stored.*, coalesce(outcome, 'untouched')
FROM stored LEFT JOIN offers USING (entity_name, record_id)
WHERE outcome IS DISTINCT FROM 'updated'
