WITH lists AS (
    SELECT dense_rank() OVER (ORDER BY run_id) AS list_no,
        run_id, record_id, full_name, email, status
    FROM feed
    WHERE entity_name = 'users' AND record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, record_id ORDER BY arrival_no DESC) = 1
    UNION ALL
    SELECT 0, NULL, record_id, full_name, email, status FROM users_raw
),
compared AS (
    SELECT run_id, record_id, was, now
    FROM (SELECT list_no + 1 AS list_no, record_id, [full_name, email, status] AS was FROM lists)
    FULL JOIN (SELECT list_no, record_id, [full_name, email, status] AS now FROM lists)
        USING (list_no, record_id)
    JOIN (SELECT DISTINCT list_no, run_id FROM lists WHERE list_no > 0) USING (list_no)
)
SELECT run_id, record_id, CASE WHEN was IS NULL THEN 'joined' ELSE 'left' END AS change_kind,
    NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM compared
WHERE was IS NULL OR now IS NULL
UNION ALL
SELECT run_id, record_id, kind, was[place], now[place]
FROM compared, (VALUES (1, 'full_name'), (2, 'email'), (3, 'status')) AS kinds(place, kind)
WHERE was IS NOT NULL AND now IS NOT NULL AND was[place] IS DISTINCT FROM now[place]
