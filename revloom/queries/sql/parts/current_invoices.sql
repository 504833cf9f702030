-- Each invoice as last delivered.
SELECT DISTINCT ON (invoice_id) * FROM raw_invoices ORDER BY invoice_id, loaded_at DESC
