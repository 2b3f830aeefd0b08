-- User-days per city name.
WITH cd AS (
  SELECT DISTINCT CAST(e.event_ts AS DATE) AS d, e.customer_id, r.region_id, r.city
  FROM user_events e JOIN customers c ON c.customer_id = e.customer_id
  JOIN regions r ON r.region_id = c.region_id
  WHERE lower(e.event_type) IN ('login', 'payment_initiated', 'purchase_completed'))
SELECT city, COUNT(*) AS active_users FROM cd GROUP BY city
