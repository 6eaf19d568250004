SELECT own.record_id, own.manager_id,
    max(superior_id) FILTER (theirs.manager_id IS NULL) AS top_id,
    max(steps) FILTER (theirs.manager_id IS NULL) AS depth,
    count(*) FILTER (theirs.manager_id = own.record_id) > 0 AS in_loop
FROM managers AS own
JOIN superiors USING (record_id)
JOIN managers AS theirs ON theirs.record_id = superior_id
GROUP BY own.record_id, own.manager_id
