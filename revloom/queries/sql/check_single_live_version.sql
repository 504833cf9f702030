-- uses: customer_months
SELECT * FROM customer_months WHERE versions_live_at_month_end >= 2
