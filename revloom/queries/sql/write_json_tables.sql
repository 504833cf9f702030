-- uses: stg_customers, stg_plans, stg_subscriptions, stg_subscription_events, stg_invoices
WITH contents(table_name, row_count, filled, characters) AS (
    SELECT 'customers', count(*), [UNPACK(count(COLUMNS(*)))],
           sum(length(concat(customer_id, company_name, industry, region, employee_size_band)))
    FROM stg_customers
    UNION ALL
    SELECT 'plans', count(*), [UNPACK(count(COLUMNS(*)))],
           sum(length(concat(plan_name)))
    FROM stg_plans
    UNION ALL
    SELECT 'subscriptions', count(*), [UNPACK(count(COLUMNS(*)))],
           sum(length(concat(subscription_id, customer_id, status)))
    FROM stg_subscriptions
    UNION ALL
    SELECT 'subscription_events', count(*), [UNPACK(count(COLUMNS(*)))],
           sum(length(concat(event_id, subscription_id, event_type)))
    FROM stg_subscription_events
    UNION ALL
    SELECT 'invoices', count(*), [UNPACK(count(COLUMNS(*)))],
           sum(length(concat(invoice_id, subscription_id, currency, status)))
    FROM stg_invoices
)
SELECT table_name, row_count, (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells,
       ifnull(characters, 0)::BIGINT AS text_chars, 0::BIGINT AS rows_differing
FROM contents
