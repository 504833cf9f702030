-- The 37 months of the default reporting window.
SELECT (DATE '2023-09-01' + to_months(n::INT))::DATE AS month,
       last_day(DATE '2023-09-01' + to_months(n::INT)) AS last_day
FROM range(37) AS numbers(n)
