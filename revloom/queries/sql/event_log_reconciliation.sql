-- uses: parts/current_events
WITH expected AS (
    SELECT subscription_id, 'open' AS kind, valid_from AS event_date, 1::BIGINT AS wanted FROM raw_subscriptions
    UNION ALL
    SELECT subscription_id, 'cancel', valid_to, 1 FROM raw_subscriptions WHERE status = 'canceled' AND valid_to IS NOT NULL
), logged AS (
    SELECT subscription_id, if(event_type = 'cancel', 'cancel', 'open') AS kind, event_date, count(*) AS found
    FROM current_events
    WHERE subscription_id IS NOT NULL AND event_type IN ('signup', 'upgrade', 'downgrade', 'cancel')
    GROUP BY ALL
)
SELECT subscription_id, kind, event_date, ifnull(wanted, 0) AS expected_events, ifnull(found, 0) AS logged_events
FROM expected FULL JOIN logged USING (subscription_id, kind, event_date)
WHERE wanted IS DISTINCT FROM found
