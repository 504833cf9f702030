SELECT subscription_id, customer_id, valid_to,
       lead(subscription_id) OVER in_order AS next_subscription_id,
       lead(valid_from) OVER in_order AS next_valid_from,
       CASE WHEN valid_to < next_valid_from THEN 'gap'
            WHEN valid_to > next_valid_from THEN 'overlap'
            WHEN valid_to IS NULL THEN 'left_open' END AS issue
FROM raw_subscriptions
WHERE customer_id IS NOT NULL
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from, subscription_id)
QUALIFY next_subscription_id IS NOT NULL AND issue IS NOT NULL
