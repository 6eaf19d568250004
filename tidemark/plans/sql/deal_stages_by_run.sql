WITH states AS (
    SELECT runs.run_id, payload_json
    FROM runs JOIN sequences AS s ON s.run_id IS NULL OR s.run_id <= runs.run_id
    WHERE entity_name = 'deals'
    QUALIFY row_number() OVER (
        PARTITION BY runs.run_id, record_id ORDER BY s.run_id DESC NULLS LAST, place DESC) = 1
)
SELECT run_id, stage, count(*) AS deal_count, coalesce(sum(amount), 0) AS total_amount
FROM states LEFT JOIN details USING (payload_json)
GROUP BY ALL
