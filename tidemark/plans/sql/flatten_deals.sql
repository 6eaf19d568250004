SELECT record_id, owner_id, deal_name, stage, deal_type, lead_source, amount, seats, closing_date,
    contact_id, account_id
FROM deals
