SELECT 'customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'plans', count(*) FROM raw_plans
UNION ALL SELECT 'subscriptions', count(*) FROM raw_subscriptions
UNION ALL SELECT 'subscription_events', count(*) FROM raw_subscription_events
UNION ALL SELECT 'invoices', count(*) FROM raw_invoices
