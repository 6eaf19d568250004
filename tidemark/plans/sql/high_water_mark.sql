WITH marks AS (
    SELECT run_id, entity_name, started_at, count(arrival_no) AS row_count,
        max(modified_time_utc) AS batch_mark_utc
    FROM agenda LEFT JOIN record_feed USING (entity_name, run_id)
    WHERE entity_name <> 'users'
    GROUP BY ALL
),
compared AS (
    SELECT m.*, coalesce(
        (SELECT arg_max(batch_mark_utc, run_id) FROM marks
         WHERE entity_name = m.entity_name AND run_id < m.run_id AND batch_mark_utc IS NOT NULL),
        last_modified_time_utc) AS previous_mark_utc
    FROM marks AS m LEFT JOIN sync_state USING (entity_name)
)
SELECT * EXCLUDE (started_at),
    coalesce(batch_mark_utc < previous_mark_utc, false) AS moved_back,
    coalesce(batch_mark_utc > started_at, false) AS in_future
FROM compared
