-- Daily payment success rows flagged for low volume and stale data.
WITH d AS (
  SELECT CAST(event_ts AS DATE) AS metric_date, COUNT(*) AS payment_attempts,
         SUM(CASE WHEN upper(trim(payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END) AS s
  FROM payments GROUP BY 1),
f AS (SELECT CAST(trunc(date_diff('microsecond', MAX(event_ts), TIMESTAMP '2026-03-28 23:59:59') / 1000000.0) AS BIGINT) AS sec FROM payments)
SELECT metric_date, payment_attempts,
       ((20000 * s + payment_attempts) // (2 * payment_attempts)) / 100.0 AS success_rate_pct,
       payment_attempts < 30 AS low_volume, f.sec > 300 AS stale
FROM d, f
