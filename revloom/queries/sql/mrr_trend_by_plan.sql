-- uses: mrr_snapshot
SELECT month, plan_name, sum(total_mrr)::BIGINT AS total_mrr FROM mrr_snapshot GROUP BY ALL
