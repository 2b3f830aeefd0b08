-- Per day, the five cities, device platforms and customer segments with the lowest login-to-purchase conversion.
WITH e AS (
  SELECT CAST(event_ts AS DATE) AS d, e.customer_id, lower(trim(event_type)) AS kind, r.city, v.device_type || '/' || v.os AS platform,
         lower(trim(c.customer_segment)) AS customer_segment
  FROM user_events e LEFT JOIN customers c ON c.customer_id = e.customer_id LEFT JOIN regions r ON r.region_id = c.region_id
  LEFT JOIN devices v ON v.device_id = e.device_id),
s AS (
  SELECT d, 'city' AS dimension, city AS segment, customer_id, kind FROM e
  UNION ALL SELECT d, 'platform', platform, customer_id, kind FROM e
  UNION ALL SELECT d, 'customer_segment', customer_segment, customer_id, kind FROM e),
n AS (
  SELECT d, dimension, segment, count(DISTINCT customer_id) FILTER (kind = 'login') AS logins,
         count(DISTINCT customer_id) FILTER (kind = 'purchase_completed') AS buyers
  FROM s WHERE segment IS NOT NULL GROUP BY ALL HAVING logins > 0),
r AS (SELECT *, ((20000 * buyers + logins) // (2 * logins)) / 100.0 AS rate FROM n)
SELECT d AS metric_date, dimension, row_number() OVER (PARTITION BY d, dimension ORDER BY rate, segment) AS rank, segment,
       logins AS login_users, buyers AS converted_users, rate AS conversion_rate_pct
FROM r QUALIFY rank <= 5
