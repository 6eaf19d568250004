SELECT date_trunc('month', c.created_time_utc)::DATE AS cohort_month, c.lead_source,
    count(DISTINCT c.record_id) AS contact_count,
    count(DISTINCT d.contact_id) AS converted_count,
    count(DISTINCT d.contact_id) FILTER (d.stage = 'closed won') AS won_count,
    converted_count / contact_count AS conversion_rate
FROM contacts AS c
LEFT JOIN deals AS d ON d.contact_id = c.record_id
    AND d.created_time_utc BETWEEN c.created_time_utc AND c.created_time_utc + INTERVAL 90 DAY
WHERE c.created_time_utc IS NOT NULL
GROUP BY 1, 2
