-- uses: parts/months, subscriptions_history
SELECT customer_id, month AS month_start, subscription_id, plan_name, monthly_price,
       (valid_to <= last_day) IS NOT TRUE AS live_at_month_end
FROM subscriptions_history
JOIN months ON valid_from <= last_day AND (valid_to <= month) IS NOT TRUE
WHERE customer_id IN (SELECT customer_id FROM raw_customers)
