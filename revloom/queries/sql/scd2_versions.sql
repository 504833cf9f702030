WITH last_words AS (
    SELECT DISTINCT ON (customer_id, change_date) * FROM plan_changes ORDER BY customer_id, change_date, change_id DESC
), effective AS (
    SELECT * FROM last_words
    QUALIFY plan_id IS DISTINCT FROM lag(plan_id) OVER (PARTITION BY customer_id ORDER BY change_date)
)
SELECT opening.customer_id, opening.change_date AS valid_from, opening.change_id, opening.plan_id,
       closing.change_date AS valid_to,
       if(closing.change_id IS NOT NULL AND closing.plan_id IS NULL, 'canceled', 'active') AS status,
       closing.change_id IS NULL AS is_current
FROM effective AS opening
ASOF LEFT JOIN effective AS closing
  ON opening.customer_id = closing.customer_id AND opening.change_date < closing.change_date
WHERE opening.plan_id IS NOT NULL
