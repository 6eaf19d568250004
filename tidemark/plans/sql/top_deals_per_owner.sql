SELECT owner_id,
    row_number() OVER (PARTITION BY owner_id ORDER BY amount DESC, deals.record_id)::INTEGER
        AS deal_rank,
    deals.record_id, stage, amount, email AS owner_email
FROM deals LEFT JOIN users_raw ON users_raw.record_id = owner_id
WHERE owner_id IS NOT NULL AND amount IS NOT NULL
    AND coalesce(stage, '') NOT IN ('closed won', 'closed lost')
QUALIFY deal_rank <= 3
