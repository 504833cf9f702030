-- uses: parts/months
SELECT date_trunc('month', event_date)::DATE AS event_month,
       if(event_date < DATE '2023-09-01', 'before', 'after') AS side, count(*) AS row_count
FROM raw_subscription_events
WHERE date_trunc('month', event_date) NOT IN (SELECT month FROM months)
GROUP BY ALL
