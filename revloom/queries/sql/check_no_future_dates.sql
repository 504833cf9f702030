SELECT *, count(*) AS row_count
FROM (
    SELECT 'raw_subscription_events.event_date' AS target, event_id AS row_id, event_date AS future_date
    FROM raw_subscription_events
    UNION ALL SELECT 'raw_invoices.invoice_date', invoice_id, invoice_date FROM raw_invoices
    UNION ALL SELECT 'raw_subscriptions.valid_to', subscription_id, valid_to FROM raw_subscriptions
)
WHERE future_date > DATE '2026-09-16'
GROUP BY ALL
