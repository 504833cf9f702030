-- uses: parts/file_records
SELECT record ->> 'subscription_id' AS subscription_id,
       record ->> 'customer_id' AS customer_id,
       TRY_CAST(regexp_extract(json_extract(record, 'plan_id')::VARCHAR, '^-?\d+$') AS BIGINT) AS plan_id,
       record ->> 'status' AS status,
       TRY_CAST(regexp_extract(record ->> 'valid_from', '^\d{4}-\d\d-\d\d$') AS DATE) AS valid_from,
       TRY_CAST(regexp_extract(record ->> 'valid_to', '^\d{4}-\d\d-\d\d$') AS DATE) AS valid_to,
       TRY_CAST(regexp_extract(json_extract(record, 'is_current')::VARCHAR, '^(true|false)$') AS BOOLEAN) AS is_current
FROM file_records
WHERE table_name = 'subscriptions'
