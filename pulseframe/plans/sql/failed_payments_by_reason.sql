-- Failed attempts per day, reason and method with mean latency rounded half up.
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
