WITH marked AS (
    SELECT f.*,
        s.record_id IS NULL
            AND run_id = min(run_id) OVER (PARTITION BY f.entity_name, f.record_id) AS is_new,
        f.modified_time_utc = s.modified_time_utc OR arrival_no > min(arrival_no) OVER (
            PARTITION BY f.entity_name, f.record_id, f.modified_time_utc) AS seen_before
    FROM record_feed AS f
    LEFT JOIN stored AS s ON s.entity_name = f.entity_name AND s.record_id = f.record_id
)
SELECT entity_name, run_id, count(*) AS row_count,
    count(*) - count(record_id) AS keyless_rows,
    count(DISTINCT record_id) AS distinct_keys,
    count(DISTINCT record_id) FILTER (is_new) AS new_keys,
    count(record_id) FILTER (modified_time_utc IS NOT NULL AND seen_before) AS redelivered_rows,
    count(record_id) FILTER (owner_id IS NULL) AS ownerless_rows,
    count(record_id) FILTER (modified_time_utc IS NULL) AS undated_rows
FROM marked
GROUP BY ALL
