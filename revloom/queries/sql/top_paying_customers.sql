-- uses: parts/current_invoices
SELECT invoice_year, region,
       row_number() OVER (PARTITION BY invoice_year, region ORDER BY paid_amount DESC, customer_id)::INT AS place,
       customer_id, paid_amount,
       paid_amount / nullif(sum(paid_amount) OVER (PARTITION BY invoice_year, region), 0) AS share
FROM (
    SELECT year(invoice_date)::INT AS invoice_year, region, customer_id, ifnull(sum(amount), 0)::BIGINT AS paid_amount
    FROM current_invoices AS i
    JOIN raw_subscriptions USING (subscription_id)
    JOIN raw_customers USING (customer_id)
    WHERE i.status = 'paid'
    GROUP BY ALL
)
QUALIFY place <= 10
