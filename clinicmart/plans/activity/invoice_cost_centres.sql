SELECT invoice_id, hospital, cost_centre
FROM source_activity
WHERE lower(rtrim(invoice_id)) IN (SELECT lower(rtrim(label)) FROM lookup_codes WHERE list_name = 'invoice_key')
