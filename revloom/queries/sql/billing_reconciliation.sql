-- uses: billing_schedule, parts/current_invoices
SELECT subscription_id, invoice_date,
       CASE WHEN cycle IS NULL THEN 'unscheduled' WHEN issued IS NULL THEN 'missing' WHEN issued > 1 THEN 'doubled' END
           AS issue,
       ifnull(issued, 0) AS invoices, ifnull(billed, 0)::BIGINT AS billed_amount,
       if(cycle IS NULL, 0, amount) AS expected_amount
FROM billing_schedule
FULL JOIN (
    SELECT subscription_id, invoice_date, count(*) AS issued, sum(amount) AS billed
    FROM current_invoices WHERE subscription_id IS NOT NULL GROUP BY ALL
) USING (subscription_id, invoice_date)
WHERE issue IS NOT NULL
