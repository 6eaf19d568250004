WITH usual AS (
    SELECT owner_id, owner_name FROM stored WHERE owner_id IS NOT NULL
    GROUP BY owner_id, owner_name
    QUALIFY row_number() OVER (
        PARTITION BY owner_id ORDER BY owner_name IS NULL, count(*) DESC, owner_name) = 1
)
SELECT owner_id, coalesce(full_name, owner_name) AS owner_name, email, status,
    record_id IS NOT NULL AS is_known_user
FROM usual LEFT JOIN users_raw ON record_id = owner_id
