-- uses: uploaded/raw_customers, uploaded/raw_plans, uploaded/raw_subscriptions
-- uses: uploaded/raw_subscription_events, uploaded/raw_invoices
WITH contents(table_name, row_count, distinct_keys, filled) AS (
    SELECT 'customers', count(*), count(DISTINCT customer_id), [UNPACK(count(COLUMNS(*)))] FROM raw_customers
    UNION ALL SELECT 'plans', count(*), count(DISTINCT plan_id), [UNPACK(count(COLUMNS(*)))] FROM raw_plans
    UNION ALL SELECT 'subscriptions', count(*), count(DISTINCT subscription_id), [UNPACK(count(COLUMNS(*)))] FROM raw_subscriptions
    UNION ALL SELECT 'subscription_events', count(*), count(DISTINCT event_id), [UNPACK(count(COLUMNS(*)))] FROM raw_subscription_events
    UNION ALL SELECT 'invoices', count(*), count(DISTINCT invoice_id), [UNPACK(count(COLUMNS(*)))] FROM raw_invoices
)
SELECT table_name, count(*) FILTER (readable) AS files_loaded, count(*) FILTER (NOT readable) AS files_rejected,
       row_count, distinct_keys, (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM contents LEFT JOIN checked_files USING (table_name)
GROUP BY ALL
