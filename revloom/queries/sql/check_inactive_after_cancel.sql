-- uses: check_customer_months
SELECT customer_id, month_start, count(*) AS cancels
FROM check_customer_months
WHERE issue = 'active_after_cancel'
GROUP BY ALL
