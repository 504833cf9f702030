-- uses: subscriptions_history
SELECT subscription_id, cycle, (valid_from + to_months(cycle))::DATE AS invoice_date,
       monthly_price AS amount, 'USD' AS currency
FROM (
    SELECT *, unnest(range(date_diff('month', valid_from, DATE '2026-10-01')))::INT AS cycle
    FROM subscriptions_history
)
WHERE invoice_date < ifnull(valid_to, DATE '2026-09-16') AND invoice_date <= DATE '2026-09-16'
