SELECT entity_name, arrival_no, source_id, record_id FROM feed WHERE record_id IS NOT NULL
