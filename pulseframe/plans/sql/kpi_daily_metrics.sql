-- Daily metrics side by side; a source without rows that day gives NULL.
WITH dates AS (SELECT CAST(event_ts AS DATE) AS d FROM user_events UNION SELECT CAST(event_ts AS DATE) FROM payments
               UNION SELECT CAST(event_ts AS DATE) FROM txns),
ev AS (SELECT CAST(event_ts AS DATE) AS d,
              COUNT(DISTINCT CASE WHEN lower(event_type) IN ('login', 'payment_initiated', 'purchase_completed') THEN customer_id END) AS dau,
              COUNT(DISTINCT CASE WHEN lower(event_type) = 'login' THEN customer_id END) AS l,
              COUNT(DISTINCT CASE WHEN lower(event_type) = 'purchase_completed' THEN customer_id END) AS c
       FROM user_events GROUP BY 1),
tx AS (SELECT CAST(event_ts AS DATE) AS d, COUNT(*) AS n, CAST(SUM(amount) AS DECIMAL(22, 2)) AS v FROM txns GROUP BY 1),
pay AS (SELECT CAST(event_ts AS DATE) AS d, COUNT(*) AS n,
               SUM(CASE WHEN upper(trim(payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END)::BIGINT AS s,
               SUM(CASE WHEN upper(trim(payment_status)) = 'FAILED' THEN 1 ELSE 0 END)::BIGINT AS f
        FROM payments GROUP BY 1)
SELECT dates.d AS metric_date,
       CASE WHEN ev.dau > 0 THEN ev.dau END AS daily_active_users,
       CASE WHEN ev.l > 0 THEN ((20000 * ev.c + ev.l) // (2 * ev.l)) / 100.0 END AS conversion_rate_pct,
       tx.n AS transaction_count, tx.v AS gross_transaction_value,
       pay.n AS payment_attempts, pay.s AS successful_payments, pay.f AS failed_payments,
       CASE WHEN pay.n > 0 THEN ((20000 * pay.s + pay.n) // (2 * pay.n)) / 100.0 END AS payment_success_rate_pct
FROM dates LEFT JOIN ev ON ev.d = dates.d LEFT JOIN tx ON tx.d = dates.d LEFT JOIN pay ON pay.d = dates.d
