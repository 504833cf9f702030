-- uses: parts/file_records
SELECT record ->> 'customer_id' AS customer_id,
       record ->> 'company_name' AS company_name,
       record ->> 'industry' AS industry,
       record ->> 'region' AS region,
       record ->> 'employee_size_band' AS employee_size_band,
       TRY_CAST(regexp_extract(record ->> 'signup_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS signup_date
FROM file_records
WHERE table_name = 'customers'
