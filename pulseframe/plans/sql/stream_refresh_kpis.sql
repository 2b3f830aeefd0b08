-- Stored daily event KPIs once the whole feed is read: equal to the batch queries.
WITH e AS (SELECT CAST(event_ts AS DATE) AS d, customer_id, session_id, lower(event_type) AS t FROM user_events),
g AS (
  SELECT d,
         COUNT(DISTINCT CASE WHEN t IN ('login', 'payment_initiated', 'purchase_completed') THEN customer_id END) AS dau,
         COUNT(DISTINCT CASE WHEN t = 'login' THEN customer_id END) AS login_users,
         COUNT(DISTINCT CASE WHEN t = 'purchase_completed' THEN customer_id END) AS converted_users,
         COUNT(DISTINCT CASE WHEN t = 'login' THEN session_id END) AS login_sessions,
         COUNT(DISTINCT CASE WHEN t = 'view_merchant' THEN session_id END) AS merchant_view_sessions,
         COUNT(DISTINCT CASE WHEN t = 'payment_initiated' THEN session_id END) AS payment_started_sessions,
         COUNT(DISTINCT CASE WHEN t = 'payment_success' THEN session_id END) AS payment_success_sessions,
         COUNT(DISTINCT CASE WHEN t = 'purchase_completed' THEN session_id END) AS purchase_sessions
  FROM e GROUP BY d)
SELECT d AS metric_date, CASE WHEN dau > 0 THEN dau END AS daily_active_users, login_users, converted_users,
       CASE WHEN login_users = 0 THEN NULL
            ELSE ((20000 * converted_users + login_users) // (2 * login_users)) / 100.0 END AS conversion_rate_pct,
       login_sessions, merchant_view_sessions, payment_started_sessions, payment_success_sessions, purchase_sessions
FROM g
