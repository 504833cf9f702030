-- uses: parts/months, customer_months
SELECT month AS base_month,
       count(base.mrr) AS base_customers,
       ifnull(sum(base.mrr), 0)::BIGINT AS base_mrr,
       ifnull(sum(later.mrr), 0)::BIGINT AS later_mrr,
       ifnull(sum(least(base.mrr, later.mrr)), 0)::BIGINT AS capped_mrr,
       round(1000 * sum(later.mrr) / sum(base.mrr)) / 10 AS net_retention_pct,
       round(1000 * sum(least(base.mrr, later.mrr)) / sum(base.mrr)) / 10 AS gross_retention_pct
FROM months
LEFT JOIN customer_months AS base ON base.month_start = month AND base.mrr > 0
LEFT JOIN customer_months AS later
  ON later.customer_id = base.customer_id AND later.month_start = month + INTERVAL 12 MONTH
WHERE month <= DATE '2025-09-01'
GROUP BY month
