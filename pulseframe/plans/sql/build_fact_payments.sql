-- One row per payment with its earliest-event device, customer region and transaction merchant.
WITH ev AS (SELECT DISTINCT event_id, transaction_id, device_id, event_ts FROM user_events
            WHERE transaction_id IS NOT NULL AND device_id IS NOT NULL),
first_dev AS (
  SELECT transaction_id, device_id FROM (
    SELECT transaction_id, device_id,
           row_number() OVER (PARTITION BY transaction_id ORDER BY event_ts, event_id) AS rn FROM ev) WHERE rn = 1)
SELECT p.payment_id, p.transaction_id, p.customer_id, CAST(p.event_ts AS DATE) AS payment_date,
       upper(trim(p.payment_status)) AS payment_status, p.payment_method, p.failure_reason,
       p.processor_latency_ms, p.event_ts, f.device_id, c.region_id, t.merchant_id
FROM payments p LEFT JOIN first_dev f ON f.transaction_id = p.transaction_id
LEFT JOIN customers c ON c.customer_id = p.customer_id
LEFT JOIN txns t ON t.transaction_id = p.transaction_id
