-- uses: subscriptions_history, parts/current_invoices
SELECT DISTINCT ON (invoice_id) invoice_id, invoice_date, billed.subscription_id AS billed_subscription_id,
       billed.customer_id, live.subscription_id AS live_subscription_id, live.monthly_price AS live_price
FROM current_invoices
JOIN raw_subscriptions AS billed USING (subscription_id)
LEFT JOIN subscriptions_history AS live
  ON live.customer_id = billed.customer_id
 AND live.valid_from <= invoice_date AND invoice_date < ifnull(live.valid_to, 'infinity')
WHERE invoice_date < billed.valid_from OR billed.valid_to <= invoice_date
ORDER BY invoice_id, live.valid_from DESC, live.subscription_id DESC
