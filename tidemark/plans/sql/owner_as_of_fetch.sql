WITH profiles AS (
    SELECT 'feed' AS source, record_id, full_name, email, status, fetched_at, arrival_no
    FROM feed WHERE entity_name = 'users'
    UNION ALL
    SELECT 'stored', record_id, full_name, email, status, TIMESTAMP '-infinity', NULL FROM users_raw
)
SELECT r.entity_name, r.arrival_no, r.record_id, r.owner_id,
    coalesce(p.source, 'none') AS profile_source,
    p.full_name AS owner_full_name, p.email AS owner_email, p.status AS owner_status
FROM keyed_feed AS r
LEFT JOIN profiles AS p ON p.record_id = r.owner_id AND p.fetched_at <= r.fetched_at
WHERE r.owner_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY r.entity_name, r.arrival_no ORDER BY p.fetched_at DESC, p.arrival_no DESC) = 1
