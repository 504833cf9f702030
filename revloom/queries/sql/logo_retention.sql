-- uses: customer_months
SELECT count(DISTINCT month_start) AS cohorts,
       count(*) AS customers,
       count(*) FILTER (is_active) AS retained_customers,
       round(1000 * count(*) FILTER (is_active) / nullif(count(*), 0)) / 10 AS retention_pct
FROM customer_months JOIN raw_customers USING (customer_id)
WHERE month_start = date_trunc('month', signup_date) + INTERVAL 12 MONTH
