SELECT run_id, module_api_name, extract_id, verdict, stop_page,
    coalesce(sum(len(elements)) FILTER (page_no BETWEEN 1 AND stop_page AND http_status = 200), 0)
        ::BIGINT AS record_count,
    count(*) FILTER (page_no > stop_page) AS pages_ignored
FROM extracts JOIN counting_replies USING (run_id, module_api_name, extract_id)
GROUP BY ALL
