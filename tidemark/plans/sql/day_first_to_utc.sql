SELECT entity_name, arrival_no, field_name, raw_text, time_utc
FROM record_feed JOIN fields USING (payload_no) JOIN times ON raw_text = text
WHERE field_name IN ('Created_Time', 'Modified_Time') AND shape = 'day_first'
