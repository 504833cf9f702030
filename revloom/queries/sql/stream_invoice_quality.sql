-- uses: subscriptions_history
SELECT loaded_at::DATE AS load_day,
       count(*) AS row_count,
       count(*) FILTER (loaded_at::DATE > invoice_date + 7) AS late_rows,
       count(*) FILTER (invoice_date > loaded_at::DATE) AS future_rows,
       count(*) FILTER (valid_from IS NULL) AS orphan_rows,
       count(*) FILTER (i.status NOT IN ('paid', 'failed', 'refunded')) AS bad_status_rows,
       count(monthly_price) FILTER (amount IS DISTINCT FROM monthly_price) AS wrong_price_rows
FROM raw_invoices AS i LEFT JOIN subscriptions_history USING (subscription_id)
GROUP BY ALL
