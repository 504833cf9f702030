-- uses: subscriptions_history
WITH days AS (
    SELECT day::DATE AS day FROM generate_series(DATE '2023-09-15', DATE '2026-09-16', INTERVAL 1 DAY) AS d(day)
), customer_days AS (
    SELECT day, customer_id, max(monthly_price) AS price
    FROM subscriptions_history
    JOIN days ON valid_from <= day AND day < ifnull(valid_to, 'infinity')
    WHERE customer_id IN (SELECT customer_id FROM raw_customers)
    GROUP BY ALL
), totals AS (
    SELECT day, ifnull(sum(price), 0)::BIGINT AS mrr, count(*) FILTER (price > 0) AS paying_customers
    FROM days LEFT JOIN customer_days USING (day)
    GROUP BY day
)
SELECT today.*, today.mrr - yesterday.mrr AS mrr_change
FROM totals AS today JOIN totals AS yesterday ON yesterday.day = today.day - 1
