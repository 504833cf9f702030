-- uses: customer_mrr_changes
SELECT month_start AS month,
       sum(mrr)::BIGINT AS ending_mrr,
       ifnull(sum(step) FILTER (movement = 'new'), 0)::BIGINT AS new_mrr,
       ifnull(sum(step) FILTER (movement = 'expansion'), 0)::BIGINT AS expansion_mrr,
       ifnull(sum(step) FILTER (movement = 'contraction'), 0)::BIGINT AS contraction_mrr,
       ifnull(sum(step) FILTER (movement = 'churned'), 0)::BIGINT AS churned_mrr,
       sum(step)::BIGINT AS net_new_mrr,
       count(*) FILTER (mrr > 0) AS active_customers,
       count(*) FILTER (prev_mrr > 0) AS starting_customers,
       count(*) FILTER (movement = 'churned') AS churned_customers
FROM (SELECT *, mrr - prev_mrr AS step FROM customer_mrr_changes)
GROUP BY ALL
