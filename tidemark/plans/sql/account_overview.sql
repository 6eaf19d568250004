SELECT link AS account_id,
    first(inner_name ORDER BY modified_time_utc DESC NULLS LAST, inner_name)
        FILTER (inner_name <> '') AS account_name,
    count(*) FILTER (kind = 'contact') AS contact_count,
    count(*) FILTER (kind = 'open') AS open_deals,
    count(*) FILTER (kind = 'closed won') AS won_deals,
    count(*) FILTER (kind = 'closed lost') AS lost_deals,
    sum(amount) FILTER (kind = 'open') AS open_amount,
    sum(amount) FILTER (kind = 'closed won') AS won_amount
FROM (
    SELECT link, inner_name, modified_time_utc, amount,
        CASE WHEN entity_name = 'contacts' THEN 'contact'
             WHEN stage IN ('closed won', 'closed lost') THEN stage ELSE 'open' END AS kind
    FROM stored JOIN details USING (payload_json)
    JOIN payloads USING (payload_json) JOIN fields USING (payload_no)
    WHERE field_name = 'Account_Name' AND link IS NOT NULL
)
GROUP BY link
