-- Sessions viewing and purchasing per day and merchant category.
WITH g AS (
  SELECT CAST(e.event_ts AS DATE) AS metric_date, m.merchant_category,
         COUNT(DISTINCT CASE WHEN lower(e.event_type) = 'view_merchant' THEN e.session_id END) AS viewing_sessions,
         COUNT(DISTINCT CASE WHEN lower(e.event_type) = 'purchase_completed' THEN e.session_id END) AS purchasing_sessions
  FROM user_events e JOIN merchants m ON m.merchant_id = e.merchant_id
  WHERE lower(e.event_type) IN ('view_merchant', 'purchase_completed')
  GROUP BY 1, 2)
SELECT metric_date, merchant_category, viewing_sessions, purchasing_sessions,
       CASE WHEN viewing_sessions = 0 THEN NULL
            ELSE ((20000 * purchasing_sessions + viewing_sessions) // (2 * viewing_sessions)) / 100.0 END AS conversion_rate_pct
FROM g
