-- uses: parts/file_records
SELECT file_id, position,
       record ->> 'invoice_id' AS invoice_id,
       record ->> 'subscription_id' AS subscription_id,
       TRY_CAST(regexp_extract(record ->> 'invoice_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS invoice_date,
       TRY_CAST(regexp_extract(json_extract(record, 'amount')::VARCHAR, '^-?\d+$') AS BIGINT) AS amount,
       record ->> 'currency' AS currency,
       record ->> 'status' AS status
FROM file_records
WHERE table_name = 'invoices'
