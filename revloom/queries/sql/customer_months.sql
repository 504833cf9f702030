-- uses: customer_month_grid, month_end_state
SELECT customer_id, month_start, plan_name, ifnull(monthly_price, 0) AS mrr, true AS is_active,
       versions_live_at_month_end
FROM month_end_state
UNION ALL
SELECT customer_id, month_start, NULL, 0, false, 0
FROM customer_month_grid ANTI JOIN month_end_state USING (customer_id, month_start)
