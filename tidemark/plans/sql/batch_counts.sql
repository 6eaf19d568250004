SELECT entity_name, run_id, count(arrival_no) AS row_count
FROM agenda LEFT JOIN feed_rows USING (entity_name, run_id)
GROUP BY ALL
