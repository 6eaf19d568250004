WITH openings AS (
    SELECT *, coalesce(fetched_at, last_synced_at_utc) AS valid_from_utc
    FROM sequences LEFT JOIN contents USING (payload_json)
    QUALIFY (content = lag(content) OVER (PARTITION BY entity_name, record_id ORDER BY place))
        IS NOT TRUE
)
SELECT entity_name, record_id, row_number() OVER versions AS version_no, arrival_no, owner_id,
    modified_time_utc, payload_json, valid_from_utc,
    lead(valid_from_utc) OVER versions AS valid_to_utc,
    lead(place) OVER versions IS NULL AS is_current
FROM openings
WINDOW versions AS (PARTITION BY entity_name, record_id ORDER BY place)
