WITH steps AS (
    SELECT entity_name, record_id, arrival_no, payload_json AS later,
        lag(payload_json) OVER (PARTITION BY entity_name, record_id ORDER BY place) AS earlier
    FROM sequences
    QUALIFY earlier IS NOT NULL
),
known AS (SELECT * FROM payloads JOIN field_contents USING (payload_no))
SELECT entity_name, arrival_no, field_name, record_id,
    CASE WHEN a.content IS NULL THEN 'added' WHEN b.content IS NULL THEN 'removed'
         ELSE 'changed' END AS change_kind,
    a.text AS old_text, b.text AS new_text
FROM (SELECT * FROM steps JOIN known ON payload_json = earlier) AS a
FULL JOIN (SELECT * FROM steps JOIN known ON payload_json = later) AS b
    USING (entity_name, record_id, arrival_no, field_name)
WHERE a.content IS DISTINCT FROM b.content
