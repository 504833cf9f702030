SELECT date_trunc('month', signup_date)::DATE AS cohort_month, count(*) AS cohort_size
FROM raw_customers
WHERE signup_date IS NOT NULL
GROUP BY ALL
