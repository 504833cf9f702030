-- uses: stg_customers, stg_plans, stg_subscriptions, stg_subscription_events, stg_invoices
-- uses: parts/month_spine, subscriptions_history, customer_months, dim_customers, fct_invoices
-- uses: mrr_snapshot, mrr_movements, churn_by_month, cohort_retention
-- uses: check_customer_months, check_no_overlap, check_mrr_reconciles
WITH repeated(target, failures) AS (
    SELECT 'raw_customers.customer_id', count(*)
        FROM (SELECT 1 FROM raw_customers GROUP BY customer_id HAVING count(customer_id) > 1)
    UNION ALL SELECT 'raw_subscriptions.subscription_id', count(*)
        FROM (SELECT 1 FROM raw_subscriptions GROUP BY subscription_id HAVING count(subscription_id) > 1)
    UNION ALL SELECT 'stg_customers.customer_id', count(*)
        FROM (SELECT 1 FROM stg_customers GROUP BY customer_id HAVING count(customer_id) > 1)
    UNION ALL SELECT 'stg_plans.plan_id', count(*)
        FROM (SELECT 1 FROM stg_plans GROUP BY plan_id HAVING count(plan_id) > 1)
    UNION ALL SELECT 'stg_subscriptions.subscription_id', count(*)
        FROM (SELECT 1 FROM stg_subscriptions GROUP BY subscription_id HAVING count(subscription_id) > 1)
    UNION ALL SELECT 'stg_subscription_events.event_id', count(*)
        FROM (SELECT 1 FROM stg_subscription_events GROUP BY event_id HAVING count(event_id) > 1)
    UNION ALL SELECT 'stg_invoices.invoice_id', count(*)
        FROM (SELECT 1 FROM stg_invoices GROUP BY invoice_id HAVING count(invoice_id) > 1)
    UNION ALL SELECT 'int_subscriptions_history.subscription_id', count(*)
        FROM (SELECT 1 FROM subscriptions_history GROUP BY subscription_id HAVING count(subscription_id) > 1)
    UNION ALL SELECT 'int_month_spine.month_start', count(*)
        FROM (SELECT 1 FROM month_spine GROUP BY month_start HAVING count(month_start) > 1)
    UNION ALL SELECT 'dim_customers.customer_id', count(*)
        FROM (SELECT 1 FROM dim_customers GROUP BY customer_id HAVING count(customer_id) > 1)
    UNION ALL SELECT 'fct_invoices.invoice_id', count(*)
        FROM (SELECT 1 FROM fct_invoices GROUP BY invoice_id HAVING count(invoice_id) > 1)
    UNION ALL SELECT 'mart_mrr_movements.month', count(*)
        FROM (SELECT 1 FROM mrr_movements GROUP BY month HAVING count(month) > 1)
), missing(target, failures) AS (
    SELECT 'raw_customers.customer_id', count(*)
        FROM raw_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'raw_subscriptions.subscription_id', count(*)
        FROM raw_subscriptions WHERE subscription_id IS NULL
    UNION ALL SELECT 'stg_customers.customer_id', count(*)
        FROM stg_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_plans.plan_id', count(*)
        FROM stg_plans WHERE plan_id IS NULL
    UNION ALL SELECT 'stg_subscriptions.subscription_id', count(*)
        FROM stg_subscriptions WHERE subscription_id IS NULL
    UNION ALL SELECT 'stg_subscription_events.event_id', count(*)
        FROM stg_subscription_events WHERE event_id IS NULL
    UNION ALL SELECT 'stg_invoices.invoice_id', count(*)
        FROM stg_invoices WHERE invoice_id IS NULL
    UNION ALL SELECT 'int_subscriptions_history.subscription_id', count(*)
        FROM subscriptions_history WHERE subscription_id IS NULL
    UNION ALL SELECT 'int_month_spine.month_start', count(*)
        FROM month_spine WHERE month_start IS NULL
    UNION ALL SELECT 'dim_customers.customer_id', count(*)
        FROM dim_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'fct_invoices.invoice_id', count(*)
        FROM fct_invoices WHERE invoice_id IS NULL
    UNION ALL SELECT 'mart_mrr_movements.month', count(*)
        FROM mrr_movements WHERE month IS NULL
    UNION ALL SELECT 'stg_subscriptions.customer_id', count(*)
        FROM stg_subscriptions WHERE customer_id IS NULL
    UNION ALL SELECT 'fct_invoices.customer_id', count(*)
        FROM fct_invoices WHERE customer_id IS NULL
    UNION ALL SELECT 'int_customer_months.customer_id', count(*)
        FROM customer_months WHERE customer_id IS NULL
    UNION ALL SELECT 'int_customer_months.month_start', count(*)
        FROM customer_months WHERE month_start IS NULL
    UNION ALL SELECT 'int_customer_months.mrr', count(*)
        FROM customer_months WHERE mrr IS NULL
    UNION ALL SELECT 'int_customer_months.is_active', count(*)
        FROM customer_months WHERE is_active IS NULL
    UNION ALL SELECT 'int_customer_months.versions_live_at_month_end', count(*)
        FROM customer_months WHERE versions_live_at_month_end IS NULL
    UNION ALL SELECT 'mart_mrr.month', count(*)
        FROM mrr_snapshot WHERE month IS NULL
    UNION ALL SELECT 'mart_mrr.plan_name', count(*)
        FROM mrr_snapshot WHERE plan_name IS NULL
    UNION ALL SELECT 'mart_mrr.total_mrr', count(*)
        FROM mrr_snapshot WHERE total_mrr IS NULL
    UNION ALL SELECT 'mart_mrr_movements.ending_mrr', count(*)
        FROM mrr_movements WHERE ending_mrr IS NULL
    UNION ALL SELECT 'mart_churn.churn_month', count(*)
        FROM churn_by_month WHERE churn_month IS NULL
    UNION ALL SELECT 'mart_cohort_retention.cohort_month', count(*)
        FROM cohort_retention WHERE cohort_month IS NULL
    UNION ALL SELECT 'mart_cohort_retention.active_month', count(*)
        FROM cohort_retention WHERE active_month IS NULL
    UNION ALL SELECT 'mart_cohort_retention.retention_pct', count(*)
        FROM cohort_retention WHERE retention_pct IS NULL
), dangling(target, failures) AS (
    SELECT 'stg_subscriptions.customer_id', count(customer_id)
        FROM stg_subscriptions ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'int_subscriptions_history.customer_id', count(customer_id)
        FROM subscriptions_history ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'int_customer_months.customer_id', count(customer_id)
        FROM customer_months ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'dim_customers.customer_id', count(customer_id)
        FROM dim_customers ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'fct_invoices.customer_id', count(customer_id)
        FROM fct_invoices ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'stg_subscriptions.plan_id', count(plan_id)
        FROM stg_subscriptions ANTI JOIN raw_plans USING (plan_id)
    UNION ALL SELECT 'int_subscriptions_history.plan_id', count(plan_id)
        FROM subscriptions_history ANTI JOIN raw_plans USING (plan_id)
    UNION ALL SELECT 'stg_subscription_events.subscription_id', count(subscription_id)
        FROM stg_subscription_events ANTI JOIN raw_subscriptions USING (subscription_id)
    UNION ALL SELECT 'stg_invoices.subscription_id', count(subscription_id)
        FROM stg_invoices ANTI JOIN raw_subscriptions USING (subscription_id)
    UNION ALL SELECT 'fct_invoices.subscription_id', count(subscription_id)
        FROM fct_invoices ANTI JOIN raw_subscriptions USING (subscription_id)
    UNION ALL SELECT 'int_customer_months.month_start', count(month_start)
        FROM customer_months ANTI JOIN month_spine USING (month_start)
), unlisted(target, failures) AS (
    SELECT 'stg_subscriptions.status', count(DISTINCT status)
        FROM stg_subscriptions WHERE status NOT IN ('active', 'canceled')
    UNION ALL SELECT 'stg_subscription_events.event_type', count(DISTINCT event_type)
        FROM stg_subscription_events WHERE event_type NOT IN ('signup', 'upgrade', 'downgrade', 'cancel')
    UNION ALL SELECT 'stg_invoices.status', count(DISTINCT status)
        FROM stg_invoices WHERE status NOT IN ('paid', 'failed', 'refunded')
    UNION ALL SELECT 'dim_customers.customer_status', count(DISTINCT customer_status)
        FROM dim_customers WHERE customer_status NOT IN ('active', 'churned')
    UNION ALL SELECT 'mart_mrr.plan_name', count(DISTINCT plan_name)
        FROM mrr_snapshot WHERE plan_name NOT IN ('Starter', 'Pro', 'Enterprise')
    UNION ALL SELECT 'mart_churn.plan_name', count(DISTINCT plan_name)
        FROM churn_by_month WHERE plan_name NOT IN ('Starter', 'Pro', 'Enterprise')
), broken(target, failures) AS (
    SELECT 'check_customer_months', count(*) FROM check_customer_months
    UNION ALL SELECT 'check_no_overlap', count(*) FROM check_no_overlap
    UNION ALL SELECT 'check_mrr_reconciles', count(*) FILTER (NOT sums_match) + count(*) FILTER (NOT snapshot_matches)
        FROM check_mrr_reconciles
)
SELECT target, 'unique' AS kind, failures FROM repeated
UNION ALL SELECT target, 'not_null', failures FROM missing
UNION ALL SELECT target, 'relationships', failures FROM dangling
UNION ALL SELECT target, 'accepted_values', failures FROM unlisted
UNION ALL SELECT target, 'invariant', failures FROM broken
