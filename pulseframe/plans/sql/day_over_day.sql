-- Change of the daily measures against the previous calendar day.
WITH dates AS (SELECT CAST(event_ts AS DATE) AS d FROM user_events UNION SELECT CAST(event_ts AS DATE) FROM payments
               UNION SELECT CAST(event_ts AS DATE) FROM txns),
ev AS (SELECT CAST(event_ts AS DATE) AS d, COUNT(DISTINCT customer_id) AS dau FROM user_events
       WHERE lower(event_type) IN ('login', 'payment_initiated', 'purchase_completed') GROUP BY 1),
tx AS (SELECT CAST(event_ts AS DATE) AS d, COUNT(*) AS n, CAST(SUM(amount) AS DECIMAL(22, 2)) AS v FROM txns GROUP BY 1),
pay AS (SELECT CAST(event_ts AS DATE) AS d, COUNT(*) AS n,
               SUM(CASE WHEN upper(trim(payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END) AS s FROM payments GROUP BY 1),
daily AS (SELECT dates.d, ev.dau, tx.n, tx.v,
                 CASE WHEN pay.n > 0 THEN ((20000 * pay.s + pay.n) // (2 * pay.n)) / 100.0 END AS r
          FROM dates LEFT JOIN ev ON ev.d = dates.d LEFT JOIN tx ON tx.d = dates.d LEFT JOIN pay ON pay.d = dates.d)
SELECT a.d AS metric_date, a.dau AS daily_active_users, a.dau - b.dau AS dau_change,
       a.n AS transaction_count, a.n - b.n AS transaction_count_change,
       a.v AS gross_transaction_value, CAST(a.v - b.v AS DECIMAL(23, 2)) AS gross_value_change,
       a.r AS payment_success_rate_pct, round(a.r - b.r, 2) AS success_rate_change_pp
FROM daily a LEFT JOIN daily b ON b.d = a.d - INTERVAL 1 DAY
