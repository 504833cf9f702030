-- uses: versions_in_month
SELECT customer_id, month_start,
       max(plan_name) FILTER (live_at_month_end) AS plan_name,
       max(monthly_price) FILTER (live_at_month_end) AS monthly_price,
       count(*) FILTER (live_at_month_end) AS versions_live_at_month_end
FROM versions_in_month
GROUP BY ALL
