-- uses: customer_months
WITH cells AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month, month_start AS month,
           sum(mrr)::BIGINT AS cohort_mrr, count(*) FILTER (mrr > 0) AS paying_customers
    FROM customer_months JOIN raw_customers USING (customer_id)
    WHERE signup_date BETWEEN DATE '2023-09-01' AND last_day(month_start)
    GROUP BY ALL
)
SELECT cohort_month, cell.month, date_sub('month', cohort_month, cell.month)::INT AS months_since_signup,
       cell.cohort_mrr, cell.paying_customers,
       round(1000 * cell.cohort_mrr / nullif(opening.cohort_mrr, 0)) / 10 AS retention_pct
FROM cells AS cell JOIN cells AS opening USING (cohort_month)
WHERE opening.month = cohort_month
