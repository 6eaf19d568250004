SELECT coalesce(nullif(concat_ws('_',
        CASE WHEN grouping(owner_id) = 0 THEN 'owner' END,
        CASE WHEN grouping(stage) = 0 THEN 'stage' END), ''), 'all') AS grouped_by,
    owner_id, stage, count(*) AS deal_count, count(amount) AS priced_count,
    sum(amount) AS total_amount
FROM deals
GROUP BY CUBE (owner_id, stage)
HAVING count(*) > 0
