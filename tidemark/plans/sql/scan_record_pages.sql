SELECT run_id, module_api_name, extract_id, page_no, pos, source_id, payload_json
FROM page_elements LEFT JOIN meanings USING (payload_json)
