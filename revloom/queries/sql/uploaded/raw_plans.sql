-- uses: parts/file_records
SELECT TRY_CAST(regexp_extract(json_extract(record, 'plan_id')::VARCHAR, '^-?\d+$') AS BIGINT) AS plan_id,
       record ->> 'plan_name' AS plan_name,
       TRY_CAST(regexp_extract(json_extract(record, 'monthly_price')::VARCHAR, '^-?\d+$') AS BIGINT) AS monthly_price,
       TRY_CAST(regexp_extract(json_extract(record, 'annual_price')::VARCHAR, '^-?\d+$') AS BIGINT) AS annual_price
FROM file_records
WHERE table_name = 'plans'
