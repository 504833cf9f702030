-- uses: dim_customers
WITH cells AS (
    SELECT grouping(region, industry, employee_size_band)::INT AS level, region, industry, employee_size_band,
           count(*) AS n, count(*) FILTER (customer_status = 'churned') AS hits
    FROM dim_customers
    GROUP BY CUBE (region, industry, employee_size_band)
)
SELECT level, region, industry, employee_size_band, n AS customers, hits AS churned_customers, p AS churn_rate,
       if(hits = 0, 0, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n))
           AS rate_low,
       (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS rate_high
FROM (SELECT *, hits / n AS p, 1.96::DOUBLE AS z FROM cells WHERE n > 0)
