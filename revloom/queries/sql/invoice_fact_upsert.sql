-- uses: subscriptions_history, parts/current_invoices
SELECT invoice_id, subscription_id, customer_id, plan_name, invoice_date,
       date_trunc('month', invoice_date)::DATE AS invoice_month, amount, currency, i.status, loaded_at
FROM current_invoices AS i LEFT JOIN subscriptions_history USING (subscription_id)
