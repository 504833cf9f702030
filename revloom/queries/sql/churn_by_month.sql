-- uses: cancellations, subscriptions_history
SELECT date_trunc('month', cancel_date)::DATE AS churn_month, plan_name,
       count(DISTINCT subscription_id) AS churned_subscriptions,
       round(10 * sum(cancel_date - signup_date) / count(signup_date)) / 10 AS avg_days_to_churn
FROM cancellations
JOIN subscriptions_history USING (subscription_id, customer_id)
JOIN raw_customers USING (customer_id)
GROUP BY ALL
