-- uses: customer_months
SELECT date_trunc('month', signup_date)::DATE AS cohort_month, month_start AS active_month,
       count(*) FILTER (is_active) AS active_customers, count(*) AS cohort_size
FROM customer_months JOIN raw_customers USING (customer_id)
WHERE signup_date <= last_day(month_start)
GROUP BY ALL
