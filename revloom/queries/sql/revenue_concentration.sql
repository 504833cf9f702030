-- uses: customer_months
SELECT month_start AS month, plan_name, count(*) AS customer_count, sum(mrr)::BIGINT AS total_mrr,
       round(1000 * count(*) / sum(count(*)) OVER that_month) / 10 AS customer_share_pct,
       round(1000 * sum(mrr) / nullif(sum(sum(mrr)) OVER that_month, 0)) / 10 AS mrr_share_pct
FROM customer_months
WHERE plan_name IS NOT NULL
GROUP BY month_start, plan_name
WINDOW that_month AS (PARTITION BY month_start)
