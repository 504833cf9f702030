SELECT event_type, count(*) AS event_rows, count(DISTINCT event_id) AS distinct_events
FROM raw_subscription_events
GROUP BY ALL
