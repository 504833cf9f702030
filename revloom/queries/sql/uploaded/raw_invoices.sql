-- uses: read_json_invoices
SELECT * EXCLUDE (file_id, position) FROM read_json_invoices
