SELECT entity_name, run_id, extract_id, page_no, pos, record_id, payload_json
FROM typed
WHERE origin = 'pages'
