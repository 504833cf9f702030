-- uses: stg_customers, stg_plans, stg_subscriptions, stg_subscription_events, stg_invoices
-- uses: parts/month_spine, subscriptions_history, customer_months, dim_customers, fct_invoices
-- uses: mrr_snapshot, mrr_movements, churn_by_month, cohort_retention
WITH contents(model, row_count, filled) AS (
    SELECT 'stg_customers', count(*), [UNPACK(count(COLUMNS(*)))] FROM stg_customers
    UNION ALL SELECT 'stg_plans', count(*), [UNPACK(count(COLUMNS(*)))] FROM stg_plans
    UNION ALL SELECT 'stg_subscriptions', count(*), [UNPACK(count(COLUMNS(*)))] FROM stg_subscriptions
    UNION ALL SELECT 'stg_subscription_events', count(*), [UNPACK(count(COLUMNS(*)))] FROM stg_subscription_events
    UNION ALL SELECT 'stg_invoices', count(*), [UNPACK(count(COLUMNS(*)))] FROM stg_invoices
    UNION ALL SELECT 'int_month_spine', count(*), [UNPACK(count(COLUMNS(*)))] FROM month_spine
    UNION ALL SELECT 'int_subscriptions_history', count(*), [UNPACK(count(COLUMNS(*)))] FROM subscriptions_history
    UNION ALL SELECT 'int_customer_months', count(*), [UNPACK(count(COLUMNS(*)))] FROM customer_months
    UNION ALL SELECT 'dim_customers', count(*), [UNPACK(count(COLUMNS(*)))] FROM dim_customers
    UNION ALL SELECT 'fct_invoices', count(*), [UNPACK(count(COLUMNS(*)))] FROM fct_invoices
    UNION ALL SELECT 'mart_mrr', count(*), [UNPACK(count(COLUMNS(*)))] FROM mrr_snapshot
    UNION ALL SELECT 'mart_mrr_movements', count(*), [UNPACK(count(COLUMNS(*)))] FROM mrr_movements
    UNION ALL SELECT 'mart_churn', count(*), [UNPACK(count(COLUMNS(*)))] FROM churn_by_month
    UNION ALL SELECT 'mart_cohort_retention', count(*), [UNPACK(count(COLUMNS(*)))] FROM cohort_retention
)
SELECT model, if(model ^@ 'stg_', 'view', 'table') AS kind, row_count, len(filled)::INT AS column_count,
       (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM contents
