SELECT DISTINCT ON (customer_id) customer_id, change_id, change_date, plan_id,
       if(plan_id IS NULL, 'canceled', 'active') AS status, ifnull(monthly_price, 0) AS mrr
FROM plan_changes LEFT JOIN raw_plans USING (plan_id)
WHERE change_date <= DATE '2026-09-16'
ORDER BY customer_id, change_date DESC, change_id DESC
