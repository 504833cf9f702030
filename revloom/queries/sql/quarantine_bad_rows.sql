WITH versions AS (
    SELECT subscription_id,
           CASE WHEN (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE THEN 'bad_customer'
                WHEN plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM raw_plans) THEN 'bad_plan'
                WHEN status NOT IN ('active', 'canceled') THEN 'bad_value'
                ELSE 'kept' END AS outcome
    FROM raw_subscriptions
), deliveries AS (
    SELECT 'raw_subscription_events' AS table_name, event_id AS id, loaded_at, subscription_id,
           event_type NOT IN ('signup', 'upgrade', 'downgrade', 'cancel') AS unlisted
    FROM raw_subscription_events
    UNION ALL
    SELECT 'raw_invoices', invoice_id, loaded_at, subscription_id, status NOT IN ('paid', 'failed', 'refunded')
    FROM raw_invoices
)
SELECT table_name, outcome, count(*) AS row_count
FROM (
    SELECT 'raw_subscriptions' AS table_name, outcome FROM versions
    UNION ALL
    SELECT table_name,
           CASE WHEN row_number() OVER (PARTITION BY table_name, id ORDER BY loaded_at DESC) > 1 THEN 'duplicate'
                WHEN (subscription_id IN (SELECT subscription_id FROM versions WHERE outcome = 'kept')) IS NOT TRUE
                    THEN 'bad_subscription'
                WHEN unlisted THEN 'bad_value'
                ELSE 'kept' END
    FROM deliveries
)
GROUP BY ALL
