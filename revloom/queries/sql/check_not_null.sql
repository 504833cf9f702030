-- uses: fct_invoices
SELECT 'stg_subscriptions.customer_id' AS target, subscription_id AS row_id, count(*) AS row_count
FROM raw_subscriptions WHERE customer_id IS NULL GROUP BY ALL
UNION ALL
SELECT 'fct_invoices.customer_id', invoice_id, count(*) FROM fct_invoices WHERE customer_id IS NULL GROUP BY ALL
