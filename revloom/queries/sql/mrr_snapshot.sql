-- uses: month_end_state
SELECT month_start AS month, plan_name, region,
       count(DISTINCT customer_id) AS customer_count, sum(monthly_price)::BIGINT AS total_mrr
FROM month_end_state JOIN raw_customers USING (customer_id)
GROUP BY ALL
HAVING total_mrr IS NOT NULL
