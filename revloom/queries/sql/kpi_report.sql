-- uses: run_rate, mrr_growth, revenue_retention, customer_churn_rate, parts/current_invoices
SELECT ending_mrr, annual_run_rate, paying_customers, growth_pct,
       (SELECT churn_pct FROM customer_churn_rate) AS churn_pct,
       net_retention_pct, gross_retention_pct,
       (SELECT round(1000 * count(*) FILTER (status = 'paid') / nullif(count(*), 0)) / 10
        FROM current_invoices) AS paid_invoice_pct
FROM run_rate
JOIN mrr_growth USING (month, ending_mrr)
JOIN revenue_retention ON base_month = month - INTERVAL 12 MONTH
WHERE month = DATE '2026-09-01'
