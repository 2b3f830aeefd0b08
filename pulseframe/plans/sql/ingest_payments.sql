-- Accepted payments: a known status and a failure reason only on failures.
SELECT payment_id, transaction_id, customer_id, payment_method, upper(trim(payment_status)) AS payment_status,
       failure_reason, processor_latency_ms, event_ts, CAST(event_ts AS DATE) AS payment_date
FROM payments
WHERE upper(trim(payment_status)) IN ('SUCCESS', 'FAILED', 'PENDING')
  AND (failure_reason IS NULL OR upper(trim(payment_status)) = 'FAILED')
