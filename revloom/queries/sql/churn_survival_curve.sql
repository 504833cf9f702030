-- uses: parts/tenures, parts/first_versions
WITH lives AS (
    SELECT * FROM tenures JOIN first_versions USING (customer_id) WHERE plan_id IS NOT NULL
), steps AS (
    SELECT plan_id, tenure_days, count(*) AS at_risk, count(*) FILTER (canceled AND tenure = tenure_days) AS cancels
    FROM (SELECT DISTINCT plan_id, tenure::INT AS tenure_days FROM lives WHERE canceled)
    JOIN lives USING (plan_id)
    WHERE tenure >= tenure_days
    GROUP BY plan_id, tenure_days
)
SELECT *, product(1 - cancels / at_risk) OVER (PARTITION BY plan_id ORDER BY tenure_days) AS survival FROM steps
