SELECT run_id, module_api_name, extract_id, page_no, body IS NULL AS is_corrupt,
    CASE WHEN body IS NOT NULL THEN len(elements) END AS record_count,
    CASE WHEN body IS NOT NULL THEN more_records END AS more_records
FROM counting_replies
WHERE http_status = 200
