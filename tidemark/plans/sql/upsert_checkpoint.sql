WITH marks AS (
    SELECT entity_name, modified_time_utc AS last_modified_time_utc,
        TIMESTAMP '2024-03-16' AS updated_at_utc
    FROM record_feed
    WHERE modified_time_utc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity_name ORDER BY run_id DESC, modified_time_utc DESC) = 1
)
SELECT * FROM marks
UNION ALL
SELECT * FROM sync_state ANTI JOIN marks USING (entity_name)
