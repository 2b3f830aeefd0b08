-- Trailing 7- and 30-day totals per date; the rate comes from summed parts.
WITH dates AS (SELECT CAST(event_ts AS DATE) AS d FROM user_events UNION SELECT CAST(event_ts AS DATE) FROM payments
               UNION SELECT CAST(event_ts AS DATE) FROM txns),
w(window_days) AS (VALUES (7), (30)),
dau AS (SELECT CAST(event_ts AS DATE) AS d, COUNT(DISTINCT customer_id) AS v FROM user_events
        WHERE lower(event_type) IN ('login', 'payment_initiated', 'purchase_completed') GROUP BY 1)
SELECT dates.d AS metric_date, w.window_days,
       (SELECT COUNT(*) FROM txns t WHERE CAST(t.event_ts AS DATE) BETWEEN dates.d - (w.window_days - 1) * INTERVAL 1 DAY AND dates.d) AS transactions,
       (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(22, 2)) FROM txns t WHERE CAST(t.event_ts AS DATE) BETWEEN dates.d - (w.window_days - 1) * INTERVAL 1 DAY AND dates.d) AS gross_transaction_value,
       (SELECT AVG(v) FROM dau WHERE dau.d BETWEEN dates.d - (w.window_days - 1) * INTERVAL 1 DAY AND dates.d) AS avg_daily_active_users,
       (SELECT CASE WHEN COUNT(*) = 0 THEN NULL ELSE
               ((20000 * SUM(CASE WHEN upper(trim(payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*))) / 100.0 END
        FROM payments p WHERE CAST(p.event_ts AS DATE) BETWEEN dates.d - (w.window_days - 1) * INTERVAL 1 DAY AND dates.d) AS payment_success_rate_pct
FROM dates, w
