-- One headline row for the date of 2026-03-28 23:59:59.
WITH u AS (
  SELECT COUNT(DISTINCT customer_id) AS dau,
         COUNT(DISTINCT CASE WHEN lower(event_type) = 'login' THEN customer_id END) AS l,
         COUNT(DISTINCT CASE WHEN lower(event_type) = 'purchase_completed' THEN customer_id END) AS c
  FROM user_events WHERE CAST(event_ts AS DATE) = DATE '2026-03-28'),
p AS (
  SELECT COUNT(*) AS n, SUM(CASE WHEN upper(trim(payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END) AS s
  FROM payments WHERE CAST(event_ts AS DATE) = DATE '2026-03-28'),
t AS (
  SELECT COALESCE(SUM(amount), 0) AS v FROM txns WHERE CAST(event_ts AS DATE) = DATE '2026-03-28'),
f AS (SELECT MAX(event_ts) AS m FROM user_events)
SELECT DATE '2026-03-28' AS metric_date,
       u.dau AS daily_active_users,
       CASE WHEN u.l = 0 THEN NULL ELSE ((20000 * u.c + u.l) // (2 * u.l)) / 100.0 END AS conversion_rate_pct,
       CASE WHEN p.n = 0 THEN NULL ELSE ((20000 * p.s + p.n) // (2 * p.n)) / 100.0 END AS payment_success_rate_pct,
       CAST(t.v AS DECIMAL(22, 2)) AS gross_transaction_value,
       CAST(trunc(date_diff('microsecond', f.m, TIMESTAMP '2026-03-28 23:59:59') / 1000000.0) AS BIGINT) AS freshness_sec
FROM u, p, t, f
