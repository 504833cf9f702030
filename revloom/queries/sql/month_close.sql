-- uses: mrr_movements
SELECT month, (SELECT count(*) FROM raw_customers) AS stored_rows,
       lag(ending_mrr) OVER (ORDER BY month) AS opening_mrr,
       new_mrr, expansion_mrr, contraction_mrr, churned_mrr, ending_mrr
FROM mrr_movements
QUALIFY month >= DATE '2026-07-01'
