-- Distinct purchasers over distinct login users per day, rounded half up.
WITH d AS (
  SELECT CAST(event_ts AS DATE) AS metric_date,
         COUNT(DISTINCT CASE WHEN lower(event_type) = 'login' THEN customer_id END) AS login_users,
         COUNT(DISTINCT CASE WHEN lower(event_type) = 'purchase_completed' THEN customer_id END) AS converted_users
  FROM user_events GROUP BY 1)
SELECT metric_date, login_users, converted_users,
       CASE WHEN login_users = 0 THEN NULL
            ELSE ((20000 * converted_users + login_users) // (2 * login_users)) / 100.0 END AS conversion_rate_pct
FROM d
