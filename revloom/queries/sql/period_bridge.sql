-- uses: mrr_movements
SELECT grain, period_start,
       sum(new_mrr)::BIGINT AS new_mrr,
       sum(expansion_mrr)::BIGINT AS expansion_mrr,
       sum(contraction_mrr)::BIGINT AS contraction_mrr,
       sum(churned_mrr)::BIGINT AS churned_mrr,
       last(ending_mrr ORDER BY month) AS ending_mrr,
       round(10 * sum(expansion_mrr) / nullif(-sum(contraction_mrr), 0)) / 10 AS expansion_ratio
FROM (
    SELECT 'quarter' AS grain, date_trunc('quarter', month)::DATE AS period_start, * FROM mrr_movements
    UNION ALL SELECT 'year', date_trunc('year', month)::DATE, * FROM mrr_movements
    UNION ALL SELECT 'all', DATE '2023-09-01', * FROM mrr_movements
)
GROUP BY grain, period_start
