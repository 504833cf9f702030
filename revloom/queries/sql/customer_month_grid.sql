-- uses: parts/months
SELECT customer_id, month_start, last_day(month_start) AS month_end
FROM (SELECT customer_id, unnest((SELECT list(month) FROM months)) AS month_start FROM raw_customers)
