-- uses: invoice_fact_upsert
SELECT invoice_month, plan_name, status, count(*) AS invoices, ifnull(sum(amount), 0)::BIGINT AS total_amount
FROM invoice_fact_upsert
GROUP BY ALL
