-- uses: parts/months
WITH revisions(revision, cutoff) AS (
    VALUES (0, DATE '2026-01-01'), (1, DATE '2026-04-01'), (2, DATE '2026-07-01'), (3, DATE '9999-12-31')
), cells AS (
    SELECT * FROM revisions, months WHERE month < DATE '2026-01-01'
), in_force AS (
    SELECT DISTINCT ON (revision, customer_id, month) revision, customer_id, month, ifnull(monthly_price, 0) AS m
    FROM plan_changes JOIN cells ON change_date <= last_day AND loaded_at < cutoff LEFT JOIN raw_plans USING (plan_id)
    ORDER BY revision, customer_id, month, change_date DESC, change_id DESC
), steps AS (
    SELECT revision, month, m,
           lag(m, 1, 0) OVER (PARTITION BY revision, customer_id ORDER BY month) AS p,
           if(revision = 0, 0, m - lag(m, 1, 0) OVER (PARTITION BY customer_id, month ORDER BY revision)) AS moved
    FROM in_force
    UNION ALL SELECT revision, month, 0, 0, 0 FROM cells
)
SELECT revision, month,
       sum(m)::BIGINT AS ending_mrr,
       sum(if(p = 0, m, 0))::BIGINT AS new_mrr,
       sum(if(0 < p AND p < m, m - p, 0))::BIGINT AS expansion_mrr,
       sum(if(0 < m AND m < p, m - p, 0))::BIGINT AS contraction_mrr,
       sum(if(m = 0, -p, 0))::BIGINT AS churned_mrr,
       count(*) FILTER (moved <> 0) AS restated_customers,
       sum(greatest(moved, 0))::BIGINT AS mrr_raised,
       sum(least(moved, 0))::BIGINT AS mrr_lowered
FROM steps
GROUP BY ALL
