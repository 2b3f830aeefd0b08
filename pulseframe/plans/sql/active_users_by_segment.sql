-- Daily active users by normalised segment and region.
SELECT CAST(e.event_ts AS DATE) AS metric_date, lower(trim(c.customer_segment)) AS customer_segment,
       c.region_id, r.city, COUNT(DISTINCT e.customer_id) AS active_users
FROM user_events e LEFT JOIN customers c ON c.customer_id = e.customer_id
LEFT JOIN regions r ON r.region_id = c.region_id
WHERE lower(e.event_type) IN ('login', 'payment_initiated', 'purchase_completed')
GROUP BY 1, 2, 3, 4
