WITH steps AS (
    SELECT *,
        CASE entity_name WHEN 'contacts' THEN contact_mark WHEN 'deals' THEN deal_mark END AS mark,
        (SELECT count(*) FROM typed
         WHERE origin = 'pages' AND entity_name = agenda.entity_name AND run_id = agenda.run_id
        ) AS offered
    FROM sync_steps JOIN agenda USING (step_no)
    WHERE origin = 'pages'
)
SELECT entity_name,
    CASE WHEN status <> 'ok' THEN 'failing' WHEN mark > started_at THEN 'stuck' ELSE 'ok' END
        AS health,
    mark AS mark_utc,
    max(run_id) FILTER (status = 'ok') OVER entity AS last_ok_run_id,
    count(*) FILTER (status <> 'ok') OVER entity AS runs_not_ok,
    coalesce(sum(offered) FILTER (status <> 'ok') OVER entity, 0)::BIGINT AS rows_held_back
FROM steps
WINDOW entity AS (PARTITION BY entity_name)
QUALIFY run_id = max(run_id) OVER entity
