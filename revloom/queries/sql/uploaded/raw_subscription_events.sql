-- uses: parts/file_records
SELECT record ->> 'event_id' AS event_id,
       record ->> 'subscription_id' AS subscription_id,
       record ->> 'event_type' AS event_type,
       TRY_CAST(regexp_extract(record ->> 'event_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS event_date,
       TRY_CAST(regexp_extract(json_extract(record, 'old_plan_id')::VARCHAR, '^-?\d+$') AS BIGINT) AS old_plan_id,
       TRY_CAST(regexp_extract(json_extract(record, 'new_plan_id')::VARCHAR, '^-?\d+$') AS BIGINT) AS new_plan_id
FROM file_records
WHERE table_name = 'subscription_events'
