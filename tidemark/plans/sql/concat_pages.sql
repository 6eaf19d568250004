SELECT entity_name, run_id,
    row_number() OVER (PARTITION BY entity_name, run_id ORDER BY arrival) AS record_no,
    payload_json
FROM typed
WHERE origin = 'pages'
