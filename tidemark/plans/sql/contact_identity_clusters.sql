WITH RECURSIVE holdings AS (
    SELECT * FROM (
        SELECT record_id, match_email AS held FROM contacts WHERE held IS NOT NULL
        UNION ALL
        SELECT record_id, regexp_replace(phone, '[^0-9]', '', 'g') AS held
        FROM contacts WHERE length(held) >= 7
    )
    QUALIFY count(*) OVER (PARTITION BY held) <= 50
),
reached AS (
    SELECT record_id, record_id AS other_id FROM contacts_raw
    UNION
    SELECT reached.record_id, b.record_id
    FROM reached JOIN holdings AS a ON a.record_id = other_id JOIN holdings AS b USING (held)
)
SELECT record_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY record_id
