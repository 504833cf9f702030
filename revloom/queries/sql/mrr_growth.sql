-- uses: mrr_movements
SELECT now.month, now.ending_mrr, earlier.ending_mrr AS prior_year_mrr,
       round(1000 * (now.ending_mrr - earlier.ending_mrr) / nullif(earlier.ending_mrr, 0)) / 10 AS growth_pct
FROM mrr_movements AS now
LEFT JOIN mrr_movements AS earlier ON earlier.month = now.month - INTERVAL 12 MONTH
