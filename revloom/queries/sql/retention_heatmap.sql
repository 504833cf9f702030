-- uses: cohort_retention
SELECT cohort_month, cohort_size,
       any_value(retention_pct) FILTER (months_since_signup = 0) AS age_0,
       any_value(retention_pct) FILTER (months_since_signup = 1) AS age_1,
       any_value(retention_pct) FILTER (months_since_signup = 2) AS age_2,
       any_value(retention_pct) FILTER (months_since_signup = 3) AS age_3,
       any_value(retention_pct) FILTER (months_since_signup = 4) AS age_4,
       any_value(retention_pct) FILTER (months_since_signup = 5) AS age_5,
       any_value(retention_pct) FILTER (months_since_signup = 6) AS age_6,
       any_value(retention_pct) FILTER (months_since_signup = 7) AS age_7,
       any_value(retention_pct) FILTER (months_since_signup = 8) AS age_8,
       any_value(retention_pct) FILTER (months_since_signup = 9) AS age_9,
       any_value(retention_pct) FILTER (months_since_signup = 10) AS age_10,
       any_value(retention_pct) FILTER (months_since_signup = 11) AS age_11,
       any_value(retention_pct) FILTER (months_since_signup = 12) AS age_12
FROM cohort_retention
WHERE cohort_month >= DATE '2022-09-01'
GROUP BY ALL
