SELECT entity_name, arrival_no, record_id, modified_time_utc,
    max(modified_time_utc) OVER (
        record ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before_utc,
    place = max(place) OVER record AS is_final
FROM sequences
WINDOW record AS (PARTITION BY entity_name, record_id)
QUALIFY modified_time_utc < newest_before_utc
