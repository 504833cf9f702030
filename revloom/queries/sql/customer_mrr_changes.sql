-- uses: customer_months
SELECT *, CASE WHEN prev_mrr = 0 AND 0 < mrr THEN 'new'
               WHEN 0 < prev_mrr AND prev_mrr < mrr THEN 'expansion'
               WHEN 0 < mrr AND mrr < prev_mrr THEN 'contraction'
               WHEN mrr = 0 AND 0 < prev_mrr THEN 'churned'
               ELSE 'none' END AS movement
FROM (
    SELECT now.customer_id, now.month_start, now.mrr, ifnull(earlier.mrr, 0) AS prev_mrr
    FROM customer_months AS now
    LEFT JOIN customer_months AS earlier
      ON earlier.customer_id = now.customer_id AND earlier.month_start = now.month_start - INTERVAL 1 MONTH
)
