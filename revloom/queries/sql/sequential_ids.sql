-- uses: parts/current_invoices
SELECT invoice_id, seq, printf('INV_%08d', seq) AS invoice_number
FROM (
    SELECT *, row_number() OVER (ORDER BY subscription_id NULLS LAST, invoice_date, invoice_id) AS seq
    FROM current_invoices
)
