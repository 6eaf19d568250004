SELECT * FROM (
    SELECT entity_name, s.record_id,
        unnest(['record_id', 'owner_id', 'owner_name', 'created_time_utc', 'modified_time_utc'])
            AS column_name,
        unnest([s.record_id, s.owner_id, s.owner_name,
                strftime(s.created_time_utc, '%Y-%m-%dT%H:%M:%S.%f'),
                strftime(s.modified_time_utc, '%Y-%m-%dT%H:%M:%S.%f')]) AS stored_value,
        unnest([m.record_id, m.owner.id, m.owner.name,
                strftime(m.created_time_utc, '%Y-%m-%dT%H:%M:%S.%f'),
                strftime(m.modified_time_utc, '%Y-%m-%dT%H:%M:%S.%f')]) AS derived_value
    FROM stored AS s LEFT JOIN meanings AS m USING (payload_json)
)
WHERE stored_value IS DISTINCT FROM derived_value
