-- uses: parts/months
WITH in_force AS (
    SELECT DISTINCT ON (customer_id, month) customer_id, month, ifnull(monthly_price, 0) AS m
    FROM plan_changes JOIN months ON change_date <= last_day LEFT JOIN raw_plans USING (plan_id)
    ORDER BY customer_id, month, change_date DESC, change_id DESC
), steps AS (
    SELECT month, m, lag(m, 1, 0) OVER (PARTITION BY customer_id ORDER BY month) AS p FROM in_force
    UNION ALL SELECT month, 0, 0 FROM months
)
SELECT month,
       sum(m)::BIGINT AS ending_mrr,
       sum(if(p = 0, m, 0))::BIGINT AS new_mrr,
       sum(if(0 < p AND p < m, m - p, 0))::BIGINT AS expansion_mrr,
       sum(if(0 < m AND m < p, m - p, 0))::BIGINT AS contraction_mrr,
       sum(if(m = 0, -p, 0))::BIGINT AS churned_mrr,
       sum(m - p)::BIGINT AS net_new_mrr,
       count(*) FILTER (m > 0) AS active_customers,
       count(*) FILTER (p > 0) AS starting_customers,
       count(*) FILTER (m = 0 AND 0 < p) AS churned_customers
FROM steps
GROUP BY ALL
