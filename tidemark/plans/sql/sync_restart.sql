SELECT synced_tables.* EXCLUDE (origin),
    CASE entity_name WHEN 'contacts' THEN contact_mark ELSE deal_mark END AS mark_utc
FROM synced_tables JOIN sync_steps USING (origin)
WHERE origin = 'feed' AND step_no = (SELECT max(step_no) FROM sync_steps)
