-- uses: parts/current_events
SELECT event_date, event_type, count(*) AS events,
       sum(ifnull(won.monthly_price, 0) - ifnull(lost.monthly_price, 0))::BIGINT AS mrr_change
FROM current_events
LEFT JOIN raw_plans AS won ON won.plan_id = new_plan_id
LEFT JOIN raw_plans AS lost ON lost.plan_id = old_plan_id
WHERE event_type IN ('signup', 'upgrade', 'downgrade', 'cancel')
GROUP BY ALL
