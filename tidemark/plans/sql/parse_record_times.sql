SELECT raw_text,
    CASE WHEN times.stripped IS NULL THEN 'blank' WHEN time_utc IS NULL THEN 'invalid'
         ELSE shape END AS spelling,
    time_utc, count(*) AS occurrences
FROM record_feed JOIN fields USING (payload_no) JOIN times ON raw_text = text
WHERE field_name IN ('Created_Time', 'Modified_Time') AND json_type = 'string'
GROUP BY ALL
