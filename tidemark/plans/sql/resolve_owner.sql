SELECT entity_name, arrival_no, record_id, owner.field AS owner_field, owner_id, owner_name
FROM keyed_feed
