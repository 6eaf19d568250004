SELECT run_id, entity_name, trigger_name, force_full, status, fetched AS rows_upserted,
    replace(strftime(since, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS incremental_from_utc,
    replace(strftime(written, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS last_modified_written_utc
FROM sync_steps JOIN agenda USING (step_no)
WHERE origin = 'pages'
