-- uses: subscriptions_history
SELECT invoice_id, subscription_id, amount, monthly_price AS expected_amount,
       CASE WHEN valid_from IS NULL THEN 'no_version'
            WHEN monthly_price IS NULL THEN 'no_price'
            ELSE 'wrong_amount' END AS issue
FROM raw_invoices LEFT JOIN subscriptions_history USING (subscription_id)
WHERE (amount = monthly_price) IS NOT TRUE
