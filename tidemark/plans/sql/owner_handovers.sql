SELECT entity_name, from_owner_id, owner_id AS to_owner_id, count(*) AS handovers,
    count(DISTINCT record_id) AS record_count, max(fetched_at) AS last_handover_utc
FROM (
    SELECT *,
        lag(owner_id) OVER (PARTITION BY entity_name, record_id ORDER BY place) AS from_owner_id
    FROM sequences
)
WHERE place > 1 AND from_owner_id IS DISTINCT FROM owner_id
GROUP BY ALL
