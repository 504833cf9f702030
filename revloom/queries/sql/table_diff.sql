WITH earlier AS (
    SELECT * EXCLUDE (loaded_at) FROM raw_invoices WHERE loaded_at < DATE '2026-07-01'
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY invoice_id)
), later AS (
    SELECT * EXCLUDE (loaded_at) FROM raw_invoices
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY invoice_id)
)
SELECT 'before' AS side, *, count(*) AS copies FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL
UNION ALL
SELECT 'after', *, count(*) FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL
