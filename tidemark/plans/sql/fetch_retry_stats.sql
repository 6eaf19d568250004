WITH replies AS (
    SELECT *, http_status IN (429, 500, 502, 503, 504) AS retryable,
        count(*) OVER page AS attempts, reply_id = max(reply_id) OVER page AS counts
    FROM (SELECT DISTINCT * FROM api_pages)
    WINDOW page AS (PARTITION BY run_id, module_api_name, extract_id, page_no)
)
SELECT run_id, module_api_name,
    count(*) AS replies,
    count(*) FILTER (counts) AS pages,
    count(*) FILTER (retryable) AS retryable_replies,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (counts AND attempts > 1) AS retried_pages,
    count(*) FILTER (counts AND attempts >= 3 AND retryable) AS exhausted_pages,
    coalesce(sum(strlen(body_text)), 0)::BIGINT AS body_bytes
FROM replies
GROUP BY ALL
