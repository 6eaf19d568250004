SELECT entity_name, record_id, owner_id, owner_name FROM stored WHERE owner_id IS NOT NULL
