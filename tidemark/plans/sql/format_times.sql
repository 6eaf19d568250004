SELECT entity_name, record_id,
    replace(strftime(modified_time_utc, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS report_text,
    strftime(modified_time_utc, '%Y-%m-%dT%H:%M:%S+00:00') AS request_text
FROM stored
