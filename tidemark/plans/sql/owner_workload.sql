SELECT coalesce(stored.owner_id, users_raw.record_id) AS owner_id,
    count(users_raw.record_id) > 0 AS is_known_user,
    count(*) FILTER (entity_name = 'contacts') AS contact_count,
    count(*) FILTER (entity_name = 'deals') AS deal_count,
    max(modified_time_utc) AS last_modified_utc,
    count(entity_name) / greatest(sum(count(entity_name)) OVER (), 1) AS record_share,
    rank() OVER (ORDER BY count(entity_name) DESC) AS load_rank
FROM stored FULL JOIN users_raw ON users_raw.record_id = stored.owner_id
WHERE coalesce(stored.owner_id, users_raw.record_id) IS NOT NULL
GROUP BY 1
