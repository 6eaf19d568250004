SELECT run_id, extract_id, page_no, pos, record_id, full_name, email, status, payload_json
FROM typed
WHERE origin = 'pages' AND entity_name = 'users'
