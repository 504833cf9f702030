SELECT customer_id, subscription_id AS last_subscription_id, current_rows,
       current_rows <> if(status = 'canceled', 0, 1) AS count_wrong,
       if(status = 'canceled', valid_to IS NULL, valid_to IS NOT NULL) AS end_wrong
FROM (
    SELECT DISTINCT ON (customer_id) *, count(*) FILTER (is_current) OVER (PARTITION BY customer_id) AS current_rows
    FROM raw_subscriptions
    WHERE customer_id IS NOT NULL
    ORDER BY customer_id, valid_from DESC, subscription_id DESC
)
WHERE count_wrong OR end_wrong
