WITH created AS (SELECT *, date_trunc('month', created_time_utc)::DATE AS month_start FROM stored),
months AS (
    SELECT entity_name,
        unnest(generate_series(
            min(created.month_start), max(created.month_start), INTERVAL 1 MONTH
        ))::DATE AS month_start
    FROM created
    GROUP BY entity_name
)
SELECT entity_name, month_start, count(record_id) AS created_count,
    count(DISTINCT owner_id) AS owner_count,
    sum(count(record_id)) OVER (PARTITION BY entity_name ORDER BY month_start)::BIGINT
        AS running_count
FROM months LEFT JOIN created USING (entity_name, month_start)
GROUP BY entity_name, month_start
