-- Daily payment success of premium customers' mobile payments, 2026-03-08 to 2026-03-14.
WITH ev AS (SELECT DISTINCT event_id, transaction_id, device_id, event_ts FROM user_events
            WHERE transaction_id IS NOT NULL AND device_id IS NOT NULL),
first_dev AS (
  SELECT transaction_id, device_id FROM (
    SELECT transaction_id, device_id,
           row_number() OVER (PARTITION BY transaction_id ORDER BY event_ts, event_id) AS rn FROM ev) WHERE rn = 1),
p AS (
  SELECT p.* FROM payments p
  JOIN customers c ON c.customer_id = p.customer_id AND lower(trim(c.customer_segment)) = 'premium'
  JOIN first_dev f ON f.transaction_id = p.transaction_id
  JOIN devices d ON d.device_id = f.device_id AND d.device_type = 'mobile'
  WHERE p.event_ts >= TIMESTAMP '2026-03-08' AND p.event_ts < TIMESTAMP '2026-03-15'),
g AS (SELECT CAST(event_ts AS DATE) AS metric_date, COUNT(*) AS payment_attempts,
             SUM(CASE WHEN upper(trim(payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END)::BIGINT AS successful_payments
      FROM p GROUP BY 1)
SELECT metric_date, payment_attempts, successful_payments,
       ((20000 * successful_payments + payment_attempts) // (2 * payment_attempts)) / 100.0 AS success_rate_pct
FROM g
