SELECT entity_name, record_id, arrival_no, run_id, payload_json, deliveries
FROM last_arrivals
JOIN (SELECT entity_name, record_id, count(*) AS deliveries FROM feed GROUP BY ALL)
    USING (entity_name, record_id)
