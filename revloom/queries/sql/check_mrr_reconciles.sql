-- uses: mrr_movements, mrr_snapshot
SELECT month, ending_mrr, ifnull(sum(total_mrr), 0)::BIGINT AS snapshot_mrr, net_new_mrr,
       any_value(new_mrr + expansion_mrr + contraction_mrr + churned_mrr) AS movement_total,
       movement_total = net_new_mrr AS sums_match, snapshot_mrr = ending_mrr AS snapshot_matches
FROM mrr_movements LEFT JOIN mrr_snapshot USING (month)
GROUP BY month, ending_mrr, net_new_mrr
