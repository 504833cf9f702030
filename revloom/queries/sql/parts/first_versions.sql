-- Each customer's earliest version.
SELECT DISTINCT ON (customer_id) customer_id, plan_id
FROM raw_subscriptions
WHERE customer_id IS NOT NULL
ORDER BY customer_id, valid_from, subscription_id
