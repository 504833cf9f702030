WITH counts AS (
    SELECT month(day)::INT AS calendar_month, count(signup_date) AS signups, count(DISTINCT day) AS eligible_days
    FROM generate_series(DATE '2023-09-16', DATE '2026-08-16', INTERVAL 1 DAY) AS days(day)
    LEFT JOIN raw_customers ON signup_date = day::DATE
    GROUP BY ALL
)
SELECT *, signups / eligible_days AS signups_per_day,
       signups / eligible_days / (SELECT nullif(sum(signups), 0) / sum(eligible_days) FROM counts
                                  WHERE calendar_month NOT IN (1, 9)) AS baseline_multiple
FROM counts
