WITH periods AS (
    SELECT customer_id, subscription_id AS id, valid_from AS begins, ifnull(valid_to, DATE '9999-12-31') AS ends
    FROM raw_subscriptions
)
SELECT customer_id, one.id AS first_version, other.id AS second_version
FROM periods AS one JOIN periods AS other USING (customer_id)
WHERE one.id < other.id AND NOT (one.ends <= other.begins OR other.ends <= one.begins)
