-- uses: mrr_movements
SELECT month,
       unnest(['new', 'expansion', 'contraction', 'churned']) AS movement,
       unnest([new_mrr, expansion_mrr, contraction_mrr, churned_mrr]) AS amount
FROM mrr_movements
