-- uses: cancellations
SELECT *, date_trunc('month', signup_date)::DATE AS signup_cohort_month,
       if(customer_id IN (SELECT customer_id FROM cancellations), 'churned', 'active') AS customer_status
FROM raw_customers
