WITH held AS (
    SELECT DISTINCT entity_name, field_name, json_type
    FROM all_stored JOIN payloads USING (payload_json) JOIN fields USING (payload_no)
),
sent AS (
    SELECT entity_name, field_name, json_type, min(run_id) AS first_run_id, count(*) AS row_count
    FROM feed JOIN fields USING (payload_no)
    GROUP BY ALL
)
SELECT entity_name, field_name, json_type,
    CASE WHEN EXISTS (
        SELECT 1 FROM held WHERE entity_name = sent.entity_name AND field_name = sent.field_name)
        THEN 'new_type' ELSE 'new_field' END AS drift,
    first_run_id, row_count
FROM sent ANTI JOIN held USING (entity_name, field_name, json_type)
