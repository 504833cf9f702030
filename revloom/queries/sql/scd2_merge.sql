-- uses: scd2_versions
WITH last_words AS (
    SELECT DISTINCT ON (customer_id, change_date) * FROM plan_changes
    WHERE loaded_at < DATE '2026-01-01'
    ORDER BY customer_id, change_date, change_id DESC
), effective AS (
    SELECT * FROM last_words
    QUALIFY plan_id IS DISTINCT FROM lag(plan_id) OVER (PARTITION BY customer_id ORDER BY change_date)
), earlier AS (
    SELECT customer_id, change_date AS valid_from, plan_id, lead(change_date) OVER by_date AS valid_to,
           if(lead(plan_id IS NULL) OVER by_date, 'canceled', 'active') AS status, valid_to IS NULL AS is_current
    FROM effective
    WINDOW by_date AS (PARTITION BY customer_id ORDER BY change_date)
    QUALIFY plan_id IS NOT NULL
), merged AS (
    SELECT * EXCLUDE (change_id) FROM scd2_versions
)
SELECT *, 'unchanged' AS action FROM (FROM merged INTERSECT FROM earlier)
UNION ALL SELECT *, 'updated' FROM (FROM merged EXCEPT FROM earlier) SEMI JOIN earlier USING (customer_id, valid_from)
UNION ALL SELECT *, 'inserted' FROM merged ANTI JOIN earlier USING (customer_id, valid_from)
UNION ALL SELECT *, 'deleted' FROM earlier ANTI JOIN merged USING (customer_id, valid_from)
