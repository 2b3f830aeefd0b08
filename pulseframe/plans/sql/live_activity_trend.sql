-- Per-minute activity from 2026-03-28 22:59:59 on (inclusive, no upper bound).
WITH g AS (
  SELECT date_trunc('minute', event_ts) AS metric_minute,
         COUNT(DISTINCT customer_id) AS active_users,
         COUNT(DISTINCT CASE WHEN lower(event_type) = 'login' THEN session_id END) AS login_sessions,
         COUNT(DISTINCT CASE WHEN lower(event_type) = 'purchase_completed' THEN session_id END) AS purchase_sessions
  FROM user_events WHERE event_ts >= TIMESTAMP '2026-03-28 22:59:59' GROUP BY 1)
SELECT metric_minute, active_users, login_sessions, purchase_sessions,
       CASE WHEN login_sessions = 0 THEN NULL
            ELSE ((20000 * purchase_sessions + login_sessions) // (2 * login_sessions)) / 100.0 END AS conversion_rate_pct
FROM g
