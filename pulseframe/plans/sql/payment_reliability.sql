-- Per-attempt payment reliability per day, region and method.
WITH g AS (
  SELECT CAST(p.event_ts AS DATE) AS metric_date, r.region_id, r.city, p.payment_method,
         COUNT(*) AS payment_attempts,
         SUM(CASE WHEN upper(trim(p.payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END)::BIGINT AS successful_payments,
         SUM(CASE WHEN upper(trim(p.payment_status)) = 'FAILED' THEN 1 ELSE 0 END)::BIGINT AS failed_payments
  FROM payments p LEFT JOIN customers c ON c.customer_id = p.customer_id
  LEFT JOIN regions r ON r.region_id = c.region_id
  GROUP BY 1, 2, 3, 4)
SELECT metric_date, region_id, city, payment_method, payment_attempts, successful_payments, failed_payments,
       ((20000 * successful_payments + payment_attempts) // (2 * payment_attempts)) / 100.0 AS success_rate_pct,
       ((20000 * failed_payments + payment_attempts) // (2 * payment_attempts)) / 100.0 AS failure_rate_pct
FROM g
