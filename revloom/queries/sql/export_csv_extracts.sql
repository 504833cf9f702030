-- uses: mrr_snapshot, mrr_movements, churn_by_month, cohort_retention, dim_customers, fct_invoices
SELECT extract_name, row_count, ifnull(control, 0)::BIGINT AS control_total
FROM (
    SELECT 'mrr_by_month' AS extract_name, count(*) AS row_count, sum(total_mrr) AS control FROM mrr_snapshot
    UNION ALL SELECT 'mrr_movements', count(*), sum(net_new_mrr) FROM mrr_movements
    UNION ALL SELECT 'churn_by_month', count(*), sum(churned_subscriptions) FROM churn_by_month
    UNION ALL SELECT 'cohort_retention', count(*), sum(active_customers) FROM cohort_retention
    UNION ALL SELECT 'customers', count(*), sum(length(company_name)) FROM dim_customers
    UNION ALL SELECT 'invoices', count(*), sum(amount) FROM fct_invoices
)
