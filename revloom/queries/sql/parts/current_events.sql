-- Each event as last delivered.
SELECT DISTINCT ON (event_id) * FROM raw_subscription_events ORDER BY event_id, loaded_at DESC
