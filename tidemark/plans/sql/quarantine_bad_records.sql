SELECT entity_name, arrival_no, run_id,
    CASE WHEN payload_no IS NULL THEN 'unreadable' WHEN over_wide THEN 'over_wide'
         ELSE 'keyless' END AS reason,
    record_id, payload_json
FROM feed
WHERE record_id IS NULL OR over_wide
