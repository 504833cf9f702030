SELECT invoice_id, subscription_id, customer_id, plan_name, invoice_date,
       date_trunc('month', invoice_date)::DATE AS invoice_month, amount, currency, raw_invoices.status
FROM raw_invoices
LEFT JOIN raw_subscriptions USING (subscription_id)
LEFT JOIN raw_plans USING (plan_id)
