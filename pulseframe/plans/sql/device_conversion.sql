-- Conversion by day, device type and OS over events whose device is known.
WITH ev AS (
  SELECT DISTINCT event_id, customer_id, device_id, lower(event_type) AS t, CAST(event_ts AS DATE) AS d
  FROM user_events),
a AS (
  SELECT ev.d AS metric_date, dv.device_type, dv.os,
         COUNT(DISTINCT CASE WHEN ev.t = 'login' THEN ev.customer_id END) AS login_users,
         COUNT(DISTINCT CASE WHEN ev.t = 'purchase_completed' THEN ev.customer_id END) AS converted_users
  FROM ev JOIN devices dv ON dv.device_id = ev.device_id
  GROUP BY 1, 2, 3)
SELECT metric_date, device_type, os, login_users, converted_users,
       CASE WHEN login_users = 0 THEN NULL
            ELSE ((20000 * converted_users + login_users) // (2 * login_users)) / 100.0 END AS conversion_rate_pct
FROM a
