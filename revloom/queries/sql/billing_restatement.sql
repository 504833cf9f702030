-- uses: parts/months, parts/current_invoices
WITH views AS (
    (SELECT DISTINCT ON (month, invoice_id) 'closing' AS seen, month, raw_invoices.*
     FROM months JOIN raw_invoices ON loaded_at < month + INTERVAL 1 MONTH
     ORDER BY month, invoice_id, loaded_at DESC)
    UNION ALL
    SELECT 'final', date_trunc('month', invoice_date)::DATE, * FROM current_invoices
)
SELECT month,
       count(*) FILTER (seen = 'closing') AS closing_invoices,
       count(*) FILTER (seen = 'final') AS final_invoices,
       ifnull(sum(amount) FILTER (seen = 'closing' AND status = 'paid'), 0)::BIGINT AS closing_paid,
       ifnull(sum(amount) FILTER (seen = 'final' AND status = 'paid'), 0)::BIGINT AS final_paid,
       final_paid - closing_paid AS paid_restated
FROM months LEFT JOIN (FROM views WHERE date_trunc('month', invoice_date) = month) USING (month)
GROUP BY month
