-- uses: scd2_versions
WITH versions AS (
    SELECT *, if(status = 'canceled', 2, 1)::BIGINT AS event_count,
           len(list_filter(
               range(date_diff('month', valid_from, DATE '2026-10-01')),
               lambda k: valid_from + to_months(k::INT) < ifnull(valid_to, DATE '2026-09-16')
                     AND valid_from + to_months(k::INT) <= DATE '2026-09-16'
           )) AS invoice_count
    FROM scd2_versions LEFT JOIN raw_plans USING (plan_id)
)
SELECT printf('SUB_%06d', row_number() OVER so_far) AS subscription_id, customer_id, plan_id, valid_from, valid_to,
       printf('EVT_%06d', (sum(event_count) OVER so_far - event_count + 1)::BIGINT) AS first_event_id, event_count,
       printf('INV_%08d', (sum(invoice_count) OVER so_far - nullif(invoice_count, 0) + 1)::BIGINT) AS first_invoice_id,
       invoice_count, invoice_count * ifnull(monthly_price, 0) AS billed_amount
FROM versions
WINDOW so_far AS (ORDER BY customer_id, valid_from)
