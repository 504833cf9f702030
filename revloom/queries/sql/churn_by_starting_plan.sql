-- uses: parts/first_versions, cancellations
SELECT plan_id, plan_name, count(*) AS customers,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM cancellations)) AS churned_customers,
       round(1000 * count(*) FILTER (customer_id IN (SELECT customer_id FROM cancellations)) / count(*)) / 10
           AS churn_pct
FROM first_versions LEFT JOIN raw_plans USING (plan_id)
GROUP BY plan_id, plan_name
