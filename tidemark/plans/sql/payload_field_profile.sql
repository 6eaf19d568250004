WITH RECURSIVE walked AS (
    SELECT entity_name, record_id, '' AS field_path, payload_json::JSON AS held, 'OBJECT' AS kind
    FROM all_stored SEMI JOIN payloads USING (payload_json)
    UNION ALL
    SELECT entity_name, record_id,
        field_path || '/' || replace(replace(field.key, '~', '~0'), '/', '~1'),
        field.value, field.type
    FROM walked, json_each(held) AS field
    WHERE kind = 'OBJECT'
    QUALIFY row_number() OVER (
        PARTITION BY entity_name, record_id, field_path, field.key ORDER BY field.id DESC) = 1
)
SELECT entity_name, field_path,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(kind)
         ELSE 'number' END AS json_type,
    count(*) AS record_count,
    count(*) / any_value(table_rows) AS record_share
FROM walked
JOIN (SELECT entity_name, count(*) AS table_rows FROM all_stored GROUP BY ALL) USING (entity_name)
WHERE field_path <> ''
GROUP BY ALL
