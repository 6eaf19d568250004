WITH versions AS (
    SELECT record_id, modified_time_utc AS since, arg_max(stage, place) AS stage
    FROM sequences JOIN details USING (payload_json)
    WHERE entity_name = 'deals' AND stage IS NOT NULL AND modified_time_utc IS NOT NULL
    GROUP BY record_id, modified_time_utc
),
stays AS (
    SELECT * FROM versions
    QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY record_id ORDER BY since)
),
moves AS (
    SELECT record_id, stage AS from_stage, lead(stage) OVER deal AS to_stage,
        (epoch_us(lead(since) OVER deal) - epoch_us(since)) / 3600e6 AS length
    FROM stays
    WINDOW deal AS (PARTITION BY record_id ORDER BY since)
)
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT record_id) AS deal_count,
    avg(length) AS mean_hours, median(length) AS median_hours
FROM moves
WHERE to_stage IS NOT NULL
GROUP BY ALL
