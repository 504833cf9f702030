SELECT target, missing_value, count(*) AS row_count
FROM (
    SELECT 'raw_subscriptions.customer_id' AS target, customer_id AS missing_value
    FROM raw_subscriptions ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'raw_subscriptions.plan_id', plan_id::VARCHAR FROM raw_subscriptions ANTI JOIN raw_plans USING (plan_id)
    UNION ALL
    SELECT 'raw_subscription_events.subscription_id', subscription_id
    FROM raw_subscription_events ANTI JOIN raw_subscriptions USING (subscription_id)
    UNION ALL
    SELECT 'raw_invoices.subscription_id', subscription_id
    FROM raw_invoices ANTI JOIN raw_subscriptions USING (subscription_id)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
