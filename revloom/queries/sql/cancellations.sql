SELECT customer_id, subscription_id, event_date AS cancel_date
FROM raw_subscription_events JOIN raw_subscriptions USING (subscription_id)
WHERE event_type = 'cancel'
