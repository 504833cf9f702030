-- uses: parts/current_invoices
SELECT grouping(status) = 1 AS is_total, status, count(*) AS invoices,
       ifnull(sum(amount), 0)::BIGINT AS total_amount,
       round(1000 * count(*) / (SELECT nullif(count(*), 0) FROM current_invoices)) / 10 AS share_pct
FROM current_invoices
GROUP BY ROLLUP (status)
