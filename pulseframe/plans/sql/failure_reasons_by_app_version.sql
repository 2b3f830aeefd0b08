-- Failed payments per app version of the paying device and reason.
WITH ev AS (SELECT DISTINCT event_id, transaction_id, device_id, event_ts FROM user_events
            WHERE transaction_id IS NOT NULL AND device_id IS NOT NULL),
first_dev AS (
  SELECT transaction_id, device_id FROM (
    SELECT transaction_id, device_id,
           row_number() OVER (PARTITION BY transaction_id ORDER BY event_ts, event_id) AS rn FROM ev) WHERE rn = 1)
SELECT d.app_version, COALESCE(p.failure_reason, 'UNKNOWN') AS failure_reason, COUNT(*) AS failed_payments
FROM payments p LEFT JOIN first_dev f ON f.transaction_id = p.transaction_id
LEFT JOIN devices d ON d.device_id = f.device_id
WHERE upper(trim(p.payment_status)) = 'FAILED'
GROUP BY 1, 2
