-- Rows each of the nine refreshed KPI tables holds.
SELECT 'daily_active_users' AS kpi_name, COUNT(*) AS rows_written FROM (
SELECT CAST(event_ts AS DATE) AS metric_date,
       COUNT(DISTINCT customer_id) AS daily_active_users
FROM user_events
WHERE lower(event_type) IN ('login', 'payment_initiated', 'purchase_completed')
GROUP BY 1
) AS daily_active_users_rows
UNION ALL
SELECT 'conversion_rate' AS kpi_name, COUNT(*) AS rows_written FROM (
WITH d AS (
  SELECT CAST(event_ts AS DATE) AS metric_date,
         COUNT(DISTINCT CASE WHEN lower(event_type) = 'login' THEN customer_id END) AS login_users,
         COUNT(DISTINCT CASE WHEN lower(event_type) = 'purchase_completed' THEN customer_id END) AS converted_users
  FROM user_events GROUP BY 1)
SELECT metric_date, login_users, converted_users,
       CASE WHEN login_users = 0 THEN NULL
            ELSE ((20000 * converted_users + login_users) // (2 * login_users)) / 100.0 END AS conversion_rate_pct
FROM d
) AS conversion_rate_rows
UNION ALL
SELECT 'payment_success_rate' AS kpi_name, COUNT(*) AS rows_written FROM (
WITH d AS (
  SELECT CAST(event_ts AS DATE) AS metric_date,
         COUNT(*) AS payment_attempts,
         SUM(CASE WHEN upper(trim(payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END)::BIGINT AS successful_payments
  FROM payments GROUP BY 1)
SELECT metric_date, payment_attempts, successful_payments,
       ((20000 * successful_payments + payment_attempts) // (2 * payment_attempts)) / 100.0 AS success_rate_pct
FROM d
) AS payment_success_rate_rows
UNION ALL
SELECT 'failed_payments_by_reason' AS kpi_name, COUNT(*) AS rows_written FROM (
WITH d AS (
  SELECT CAST(event_ts AS DATE) AS metric_date,
         COALESCE(failure_reason, 'UNKNOWN') AS failure_reason,
         payment_method,
         COUNT(*) AS failed_payments,
         SUM(processor_latency_ms) AS s, COUNT(processor_latency_ms) AS n
  FROM payments WHERE upper(trim(payment_status)) = 'FAILED' GROUP BY 1, 2, 3)
SELECT metric_date, failure_reason, payment_method, failed_payments,
       CASE WHEN n = 0 THEN NULL ELSE CAST((2 * s + n) // (2 * n) AS DOUBLE) END AS avg_processor_latency_ms
FROM d
) AS failed_payments_by_reason_rows
UNION ALL
SELECT 'funnel_daily' AS kpi_name, COUNT(*) AS rows_written FROM (
SELECT CAST(event_ts AS DATE) AS metric_date,
       COUNT(DISTINCT CASE WHEN lower(event_type) = 'login' THEN session_id END) AS login_sessions,
       COUNT(DISTINCT CASE WHEN lower(event_type) = 'view_merchant' THEN session_id END) AS merchant_view_sessions,
       COUNT(DISTINCT CASE WHEN lower(event_type) = 'payment_initiated' THEN session_id END) AS payment_started_sessions,
       COUNT(DISTINCT CASE WHEN lower(event_type) = 'payment_success' THEN session_id END) AS payment_success_sessions,
       COUNT(DISTINCT CASE WHEN lower(event_type) = 'purchase_completed' THEN session_id END) AS purchase_sessions
FROM user_events GROUP BY 1
) AS funnel_daily_rows
UNION ALL
SELECT 'geo_segmentation' AS kpi_name, COUNT(*) AS rows_written FROM (
WITH ev AS (
  SELECT DISTINCT event_id, customer_id, CAST(event_ts AS DATE) AS d
  FROM user_events WHERE lower(event_type) IN ('login', 'payment_initiated', 'purchase_completed')),
g AS (
  SELECT CAST(ev.d AS DATE) AS metric_date, r.country, r.state, r.city,
         COUNT(DISTINCT ev.customer_id) AS active_users,
         COUNT(p.payment_id) AS payment_attempts,
         SUM(CASE WHEN upper(trim(p.payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END)::BIGINT AS successful_payments
  FROM ev JOIN customers c ON c.customer_id = ev.customer_id
          JOIN regions r ON r.region_id = c.region_id
          LEFT JOIN payments p ON p.customer_id = ev.customer_id AND CAST(p.event_ts AS DATE) = ev.d
  GROUP BY 1, 2, 3, 4)
SELECT metric_date, country, state, city, active_users, payment_attempts, successful_payments,
       CASE WHEN payment_attempts = 0 THEN NULL
            ELSE ((20000 * successful_payments + payment_attempts) // (2 * payment_attempts)) / 100.0 END AS payment_success_rate_pct
FROM g
) AS geo_segmentation_rows
UNION ALL
SELECT 'device_segmentation' AS kpi_name, COUNT(*) AS rows_written FROM (
WITH ev AS (
  SELECT DISTINCT event_id, customer_id, device_id, transaction_id, lower(event_type) AS t,
         CAST(event_ts AS DATE) AS d
  FROM user_events),
a AS (
  SELECT ev.d AS metric_date, dv.device_type, dv.os,
         COUNT(DISTINCT CASE WHEN ev.t = 'login' THEN ev.customer_id END) AS login_users,
         COUNT(DISTINCT CASE WHEN ev.t = 'purchase_completed' THEN ev.customer_id END) AS converted_users
  FROM ev LEFT JOIN devices dv ON dv.device_id = ev.device_id
  GROUP BY 1, 2, 3),
b AS (
  SELECT CAST(p.event_ts AS DATE) AS metric_date, dv.device_type, dv.os,
         COUNT(*) AS payment_attempts,
         SUM(CASE WHEN upper(trim(p.payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END)::BIGINT AS successful_payments
  FROM payments p
  LEFT JOIN ev ON ev.transaction_id = p.transaction_id
  LEFT JOIN devices dv ON dv.device_id = ev.device_id
  GROUP BY 1, 2, 3)
SELECT a.metric_date, a.device_type, a.os, a.login_users, a.converted_users,
       CASE WHEN a.login_users = 0 THEN NULL
            ELSE ((20000 * a.converted_users + a.login_users) // (2 * a.login_users)) / 100.0 END AS conversion_rate_pct,
       b.payment_attempts, b.successful_payments,
       CASE WHEN b.payment_attempts = 0 THEN NULL
            ELSE ((20000 * b.successful_payments + b.payment_attempts) // (2 * b.payment_attempts)) / 100.0 END AS payment_success_rate_pct
FROM a LEFT JOIN b ON a.metric_date = b.metric_date AND a.device_type = b.device_type AND a.os = b.os
) AS device_segmentation_rows
UNION ALL
SELECT 'reconciliation_daily' AS kpi_name, COUNT(*) AS rows_written FROM (
SELECT CAST(event_ts AS DATE) AS metric_date,
       COUNT(*) AS transaction_count,
       CAST(SUM(amount) AS DECIMAL(22, 2)) AS gross_transaction_value,
       SUM(CASE WHEN upper(trim(transaction_status)) = 'COMPLETED' THEN 1 ELSE 0 END)::BIGINT AS completed_transactions,
       SUM(CASE WHEN upper(trim(transaction_status)) = 'FAILED' THEN 1 ELSE 0 END)::BIGINT AS failed_transactions
FROM txns GROUP BY 1
) AS reconciliation_daily_rows
UNION ALL
SELECT 'freshness' AS kpi_name, COUNT(*) AS rows_written FROM (
WITH m AS (
  SELECT 'user_events' AS table_name, MAX(event_ts) AS latest_event_ts FROM user_events
  UNION ALL SELECT 'transactions', MAX(event_ts) FROM txns
  UNION ALL SELECT 'payments', MAX(event_ts) FROM payments)
SELECT table_name, latest_event_ts,
       CAST(trunc(date_diff('microsecond', latest_event_ts, TIMESTAMP '2026-03-28 23:59:59') / 1000000.0) AS BIGINT) AS freshness_sec
FROM m
) AS freshness_rows
