SELECT match_email,
    first(record_id ORDER BY created_time_utc NULLS LAST, record_id) AS survivor_id,
    count(*) AS member_count,
    list(record_id ORDER BY record_id) AS member_ids,
    first(owner_id ORDER BY modified_time_utc DESC NULLS LAST, record_id)
        FILTER (owner_id <> '') AS owner_id,
    first(phone ORDER BY modified_time_utc DESC NULLS LAST, record_id)
        FILTER (phone <> '') AS phone,
    first(title ORDER BY modified_time_utc DESC NULLS LAST, record_id) FILTER (title <> '') AS title
FROM contacts
WHERE match_email IS NOT NULL
GROUP BY match_email
HAVING count(*) BETWEEN 2 AND 50
