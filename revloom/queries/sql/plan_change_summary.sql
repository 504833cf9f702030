-- uses: parts/current_events
SELECT count(*) FILTER (event_type = 'upgrade') AS upgrades,
       count(*) FILTER (event_type = 'downgrade') AS downgrades,
       count(DISTINCT customer_id) AS customers_changed
FROM current_events JOIN raw_subscriptions USING (subscription_id)
WHERE event_type IN ('upgrade', 'downgrade')
