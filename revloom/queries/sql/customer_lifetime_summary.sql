-- uses: subscriptions_history, cancellations, parts/first_versions, parts/current_invoices
WITH owned AS (
    SELECT customer_id, count(*) AS versions,
           max(monthly_price) FILTER (valid_from <= DATE '2026-09-16'
                                      AND (valid_to <= DATE '2026-09-16') IS NOT TRUE) AS price
    FROM subscriptions_history GROUP BY ALL
), canceled AS (
    SELECT customer_id, min(cancel_date) AS first_cancel_date FROM cancellations GROUP BY ALL
), billed AS (
    SELECT customer_id, count(*) AS issued, count(*) FILTER (i.status = 'failed') AS failed,
           sum(amount) FILTER (i.status = 'paid') AS paid,
           max(invoice_date) FILTER (i.status = 'paid') AS last_paid_date
    FROM current_invoices AS i JOIN raw_subscriptions USING (subscription_id) GROUP BY ALL
)
SELECT customer_id, ifnull(versions, 0) AS versions, plan_id AS starting_plan_id,
       ifnull(price, 0) AS current_mrr, first_cancel_date, ifnull(issued, 0) AS invoices,
       ifnull(failed, 0) AS failed_invoices, ifnull(paid, 0)::BIGINT AS paid_amount, last_paid_date
FROM raw_customers
LEFT JOIN owned USING (customer_id)
LEFT JOIN first_versions USING (customer_id)
LEFT JOIN canceled USING (customer_id)
LEFT JOIN billed USING (customer_id)
