SELECT record_id, owner_id, first_name, last_name, contact_email AS email, phone, title,
    lead_source, mailing_city, account_id, email_opt_out, tags
FROM contacts
