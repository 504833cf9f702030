-- uses: customer_mrr_changes
SELECT dimension, segment, month_start AS month,
       sum(mrr)::BIGINT AS ending_mrr,
       sum(if(movement = 'new', mrr - prev_mrr, 0))::BIGINT AS new_mrr,
       sum(if(movement = 'expansion', mrr - prev_mrr, 0))::BIGINT AS expansion_mrr,
       sum(if(movement = 'contraction', mrr - prev_mrr, 0))::BIGINT AS contraction_mrr,
       sum(if(movement = 'churned', mrr - prev_mrr, 0))::BIGINT AS churned_mrr,
       count(*) FILTER (mrr > 0) AS active_customers
FROM customer_mrr_changes
JOIN (
    SELECT customer_id, 'region' AS dimension, region AS segment FROM raw_customers
    UNION ALL SELECT customer_id, 'industry', industry FROM raw_customers
    UNION ALL SELECT customer_id, 'employee_size_band', employee_size_band FROM raw_customers
) USING (customer_id)
GROUP BY ALL
