-- Each headline measure from its own latest day, plus the smallest table freshness.
WITH ev AS (SELECT customer_id, lower(event_type) AS t, CAST(event_ts AS DATE) AS d FROM user_events),
dau AS (SELECT d, COUNT(DISTINCT customer_id) AS v FROM ev
        WHERE t IN ('login', 'payment_initiated', 'purchase_completed') GROUP BY d),
conv AS (SELECT d, COUNT(DISTINCT CASE WHEN t = 'login' THEN customer_id END) AS l,
                COUNT(DISTINCT CASE WHEN t = 'purchase_completed' THEN customer_id END) AS c
         FROM ev GROUP BY d),
pay AS (SELECT CAST(event_ts AS DATE) AS d, COUNT(*) AS n,
               SUM(CASE WHEN upper(trim(payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END) AS s
        FROM payments GROUP BY 1),
tx AS (SELECT CAST(event_ts AS DATE) AS d, SUM(amount) AS v FROM txns GROUP BY 1),
fr AS (SELECT MAX(event_ts) AS m FROM user_events UNION ALL SELECT MAX(event_ts) FROM txns
       UNION ALL SELECT MAX(event_ts) FROM payments)
SELECT (SELECT v FROM dau ORDER BY d DESC LIMIT 1) AS daily_active_users,
       (SELECT CASE WHEN l = 0 THEN NULL ELSE ((20000 * c + l) // (2 * l)) / 100.0 END FROM conv ORDER BY d DESC LIMIT 1) AS conversion_rate_pct,
       (SELECT ((20000 * s + n) // (2 * n)) / 100.0 FROM pay ORDER BY d DESC LIMIT 1) AS success_rate_pct,
       (SELECT CAST(v AS DECIMAL(22, 2)) FROM tx ORDER BY d DESC LIMIT 1) AS gross_transaction_value,
       (SELECT MIN(CAST(trunc(date_diff('microsecond', m, TIMESTAMP '2026-03-28 23:59:59') / 1000000.0) AS BIGINT)) FROM fr) AS freshness_sec
