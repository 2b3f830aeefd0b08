-- Distinct customers per day among active events.
SELECT CAST(event_ts AS DATE) AS metric_date,
       COUNT(DISTINCT customer_id) AS daily_active_users
FROM user_events
WHERE lower(event_type) IN ('login', 'payment_initiated', 'purchase_completed')
GROUP BY 1
