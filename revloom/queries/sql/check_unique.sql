SELECT target, key_value, count(*) AS row_count
FROM (
    SELECT 'raw_customers.customer_id' AS target, customer_id AS key_value FROM raw_customers
    UNION ALL SELECT 'raw_plans.plan_id', plan_id::VARCHAR FROM raw_plans
    UNION ALL SELECT 'raw_subscriptions.subscription_id', subscription_id FROM raw_subscriptions
    UNION ALL SELECT 'raw_subscription_events.event_id', event_id FROM raw_subscription_events
    UNION ALL SELECT 'raw_invoices.invoice_id', invoice_id FROM raw_invoices
)
GROUP BY ALL
HAVING count(key_value) > 1
