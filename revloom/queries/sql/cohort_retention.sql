-- uses: cohort_active_counts
SELECT cohort_month, active_month, date_sub('month', cohort_month, active_month)::INT AS months_since_signup,
       active_customers, cohort_size, round(1000 * active_customers / cohort_size) / 10 AS retention_pct
FROM cohort_active_counts
