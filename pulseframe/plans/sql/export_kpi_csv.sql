-- The daily payment success rate as exported to CSV.
WITH d AS (
  SELECT CAST(event_ts AS DATE) AS metric_date,
         COUNT(*) AS payment_attempts,
         SUM(CASE WHEN upper(trim(payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END)::BIGINT AS successful_payments
  FROM payments GROUP BY 1)
SELECT metric_date, payment_attempts, successful_payments,
       ((20000 * successful_payments + payment_attempts) // (2 * payment_attempts)) / 100.0 AS success_rate_pct
FROM d
