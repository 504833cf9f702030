SELECT e.subscription_id, event_date AS signup_date, min(invoice_date) AS first_paid_date,
       min(invoice_date - event_date)::INT AS days_to_pay
FROM raw_subscription_events AS e
LEFT JOIN raw_invoices AS i
  ON i.subscription_id = e.subscription_id AND status = 'paid' AND amount > 0
 AND invoice_date BETWEEN event_date AND event_date + 45
WHERE event_type = 'signup' AND e.subscription_id IS NOT NULL
GROUP BY ALL
