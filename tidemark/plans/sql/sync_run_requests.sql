SELECT run_id, trigger_name, force_full,
    count(*) FILTER (entity_name = 'contacts') AS contact_rows,
    count(*) FILTER (entity_name = 'deals') AS deal_rows,
    count(*) FILTER (entity_name = 'users') AS user_rows
FROM runs LEFT JOIN feed_rows USING (run_id)
GROUP BY ALL
