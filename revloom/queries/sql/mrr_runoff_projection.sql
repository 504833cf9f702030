-- uses: customer_mrr_changes
WITH RECURSIVE levels AS (
    SELECT mrr AS level, count(*) FILTER (month_start = DATE '2026-09-01') AS customers
    FROM customer_mrr_changes WHERE mrr > 0 GROUP BY ALL
), chances AS (
    SELECT prev_mrr AS origin, mrr AS destination, count(*) / sum(count(*)) OVER (PARTITION BY prev_mrr) AS chance
    FROM customer_mrr_changes WHERE prev_mrr > 0 GROUP BY prev_mrr, mrr
    UNION ALL
    SELECT level, level, if(level IN (SELECT prev_mrr FROM customer_mrr_changes), 0, 1) FROM levels
), projected AS (
    SELECT 0 AS step, level, customers::DOUBLE AS customers FROM levels
    UNION ALL
    SELECT step + 1, destination, sum(customers * chance)
    FROM projected JOIN chances ON origin = level
    WHERE step < 24 AND destination > 0
    GROUP BY step, destination
)
SELECT step AS months_ahead, level AS mrr_level, customers AS expected_customers, customers * level AS expected_mrr
FROM projected
WHERE step > 0
