-- uses: parts/months
SELECT month AS month_start FROM months
