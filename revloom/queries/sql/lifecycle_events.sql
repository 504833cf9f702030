WITH versions AS (
    SELECT *, lag(plan_id) OVER in_order AS plan_before,
           row_number() OVER in_order = 1 OR lag(status) OVER in_order IS NOT DISTINCT FROM 'canceled' AS joins
    FROM raw_subscriptions
    WHERE customer_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from, subscription_id)
)
SELECT subscription_id, 'signup' AS event_type, valid_from AS event_date,
       NULL::BIGINT AS old_plan_id, plan_id AS new_plan_id
FROM versions WHERE joins
UNION ALL
SELECT subscription_id, if(plan_id > plan_before, 'upgrade', 'downgrade'), valid_from, plan_before, plan_id
FROM versions WHERE NOT joins AND plan_id <> plan_before
UNION ALL
SELECT subscription_id, 'cancel', valid_to, plan_id, NULL
FROM versions WHERE status = 'canceled' AND valid_to IS NOT NULL
