-- Per device type and OS: summed daily users and the unweighted mean of daily conversion rates.
WITH ev AS (
  SELECT DISTINCT event_id, customer_id, device_id, lower(event_type) AS t, CAST(event_ts AS DATE) AS d
  FROM user_events),
a AS (
  SELECT ev.d, dv.device_type, dv.os,
         COUNT(DISTINCT CASE WHEN ev.t = 'login' THEN ev.customer_id END) AS l,
         COUNT(DISTINCT CASE WHEN ev.t = 'purchase_completed' THEN ev.customer_id END) AS c
  FROM ev JOIN devices dv ON dv.device_id = ev.device_id GROUP BY 1, 2, 3)
SELECT device_type, os, SUM(l)::BIGINT AS login_users, SUM(c)::BIGINT AS converted_users,
       AVG(CASE WHEN l = 0 THEN NULL ELSE ((20000 * c + l) // (2 * l)) / 100.0 END) AS avg_conversion_rate_pct
FROM a GROUP BY 1, 2
