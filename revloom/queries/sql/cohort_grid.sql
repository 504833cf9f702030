-- uses: cohort_retention
SELECT cohort_month, active_month, months_since_signup, cohort_size FROM cohort_retention
