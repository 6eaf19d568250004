SELECT arrival_no, record_id, full_name, email, status, payload_json
FROM feed
WHERE entity_name = 'users' AND record_id IS NOT NULL
