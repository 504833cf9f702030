-- uses: customer_months
SELECT month_start AS month,
       sum(mrr)::BIGINT AS ending_mrr,
       count(*) FILTER (mrr > 0) AS paying_customers,
       sum(12 * mrr)::BIGINT AS annual_run_rate,
       avg(mrr) FILTER (mrr > 0) AS mrr_per_customer
FROM customer_months
GROUP BY ALL
