SELECT 'raw_subscriptions.status' AS target, status AS bad_value, count(*) AS row_count
FROM raw_subscriptions WHERE status NOT IN ('active', 'canceled') GROUP BY ALL
UNION ALL
SELECT 'raw_subscription_events.event_type', event_type, count(*)
FROM raw_subscription_events WHERE event_type NOT IN ('signup', 'upgrade', 'downgrade', 'cancel') GROUP BY ALL
UNION ALL
SELECT 'raw_invoices.status', status, count(*)
FROM raw_invoices WHERE status NOT IN ('paid', 'failed', 'refunded') GROUP BY ALL
