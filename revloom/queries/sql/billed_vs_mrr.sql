-- uses: mrr_movements, parts/current_invoices
SELECT month, ending_mrr,
       ifnull(sum(amount), 0)::BIGINT AS billed_amount,
       ifnull(sum(amount) FILTER (status = 'paid'), 0)::BIGINT AS paid_amount,
       ifnull(sum(amount) FILTER (status = 'failed'), 0)::BIGINT AS failed_amount,
       ifnull(sum(amount) FILTER (status = 'refunded'), 0)::BIGINT AS refunded_amount,
       billed_amount - ending_mrr AS billing_gap
FROM mrr_movements LEFT JOIN current_invoices ON date_trunc('month', invoice_date) = month
GROUP BY month, ending_mrr
