SELECT subscription_id, customer_id, plan_id, plan_name, monthly_price, status, valid_from, valid_to, is_current
FROM raw_subscriptions LEFT JOIN raw_plans USING (plan_id)
