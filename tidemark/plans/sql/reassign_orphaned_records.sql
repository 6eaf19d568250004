WITH nearest AS (
    SELECT superiors.record_id AS owner_id, arg_min(superior_id, steps) AS new_owner_id,
        min(steps) AS steps_up
    FROM superiors JOIN users_raw ON users_raw.record_id = superior_id
    WHERE lower(status) = 'active'
    GROUP BY ALL
)
SELECT entity_name, record_id, owner_id,
    CASE WHEN owner_id IS NULL THEN 'no_owner'
         WHEN owner_id IN (SELECT record_id FROM users_raw) THEN 'inactive_owner'
         ELSE 'unknown_owner' END AS reason,
    new_owner_id, steps_up
FROM stored LEFT JOIN nearest USING (owner_id)
WHERE steps_up IS DISTINCT FROM 0
