SELECT * EXCLUDE (loaded_at)
FROM raw_subscription_events
WHERE event_type = 'upgrade' AND (new_plan_id > old_plan_id) IS NOT TRUE
   OR event_type = 'downgrade' AND (new_plan_id < old_plan_id) IS NOT TRUE
