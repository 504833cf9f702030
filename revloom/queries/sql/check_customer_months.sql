-- The other three issues cannot occur in a table built to the definition of customer_months.
-- uses: month_end_state, cancellations
SELECT customer_id, month_start, 'multiple_live' AS issue FROM month_end_state WHERE versions_live_at_month_end >= 2
UNION ALL
SELECT customer_id, month_start, 'active_after_cancel'
FROM month_end_state JOIN cancellations USING (customer_id)
WHERE cancel_date <= month_start
