SELECT DISTINCT event_id, subscription_id, event_type, event_date, old_plan_id, new_plan_id, customer_id
FROM raw_subscription_events LEFT JOIN raw_subscriptions USING (subscription_id)
