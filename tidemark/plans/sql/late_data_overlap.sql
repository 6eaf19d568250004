SELECT run_id, entity_name, bound AS bound_utc,
    count(modified_time_utc) FILTER (bound IS NULL OR modified_time_utc > mark) AS fresh_rows,
    count(*) FILTER (modified_time_utc BETWEEN bound AND mark) AS overlap_rows,
    count(*) FILTER (modified_time_utc < bound) AS missed_rows,
    count(arrival_no) FILTER (modified_time_utc IS NULL) AS undated_rows
FROM bounds LEFT JOIN record_feed USING (entity_name, run_id)
WHERE lookback_minutes = 5
GROUP BY run_id, entity_name, bound
