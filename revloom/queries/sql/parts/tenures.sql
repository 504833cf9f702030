-- uses: cancellations
SELECT customer_id,
       canceled_on IS NOT NULL AS canceled,
       coalesce(canceled_on, DATE '2026-09-16') - signup_date AS tenure
FROM (
    SELECT *, (SELECT min(cancel_date) FROM cancellations AS x
               WHERE x.customer_id = c.customer_id AND cancel_date <= DATE '2026-09-16') AS canceled_on
    FROM raw_customers AS c
)
WHERE tenure >= 0
