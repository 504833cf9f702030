-- uses: customer_months
SELECT now.month_start AS month, earlier.plan_name AS from_plan, now.plan_name AS to_plan,
       count(*) AS customers, sum(now.mrr - earlier.mrr)::BIGINT AS mrr_change
FROM customer_months AS now
JOIN customer_months AS earlier
  ON earlier.customer_id = now.customer_id AND earlier.month_start = now.month_start - INTERVAL 1 MONTH
WHERE earlier.plan_name IS NOT NULL OR now.plan_name IS NOT NULL
GROUP BY ALL
