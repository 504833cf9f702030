-- uses: dim_customers
SELECT count(*) AS customers,
       count(*) FILTER (customer_status = 'churned') AS churned_customers,
       round(1000 * churned_customers / nullif(customers, 0)) / 10 AS churn_pct
FROM dim_customers
