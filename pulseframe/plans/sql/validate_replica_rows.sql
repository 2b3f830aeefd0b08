-- Rows of the facts that differ from the copies read at the target.
WITH d AS (
  SELECT 'transactions' AS table_name, coalesce(s.transaction_id, t.r.transaction_id) AS row_key, s.transaction_id IS NULL AS extra, t.r IS NULL AS missing,
    concat_ws(',', CASE WHEN s.customer_id IS DISTINCT FROM t.r.customer_id THEN 'customer_id' END,
        CASE WHEN s.merchant_id IS DISTINCT FROM t.r.merchant_id THEN 'merchant_id' END,
        CASE WHEN s.amount IS DISTINCT FROM t.r.amount THEN 'amount' END,
        CASE WHEN s.currency IS DISTINCT FROM t.r.currency THEN 'currency' END,
        CASE WHEN s.transaction_status IS DISTINCT FROM t.r.transaction_status THEN 'transaction_status' END,
        CASE WHEN s.channel IS DISTINCT FROM t.r.channel THEN 'channel' END,
        CASE WHEN s.event_ts IS DISTINCT FROM t.r.event_ts THEN 'event_ts' END,
        CASE WHEN s.created_ts IS DISTINCT FROM t.r.created_ts THEN 'created_ts' END) AS changed
  FROM txns s FULL JOIN (SELECT txn AS r FROM facts_copy WHERE txn.transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn.transaction_id ORDER BY copy_id DESC) = 1) t ON s.transaction_id = t.r.transaction_id
  UNION ALL
  SELECT 'payments' AS table_name, coalesce(s.payment_id, t.r.payment_id) AS row_key, s.payment_id IS NULL AS extra, t.r IS NULL AS missing,
    concat_ws(',', CASE WHEN s.transaction_id IS DISTINCT FROM t.r.transaction_id THEN 'transaction_id' END,
        CASE WHEN s.customer_id IS DISTINCT FROM t.r.customer_id THEN 'customer_id' END,
        CASE WHEN s.payment_method IS DISTINCT FROM t.r.payment_method THEN 'payment_method' END,
        CASE WHEN s.payment_status IS DISTINCT FROM t.r.payment_status THEN 'payment_status' END,
        CASE WHEN s.failure_reason IS DISTINCT FROM t.r.failure_reason THEN 'failure_reason' END,
        CASE WHEN s.processor_latency_ms IS DISTINCT FROM t.r.processor_latency_ms THEN 'processor_latency_ms' END,
        CASE WHEN s.event_ts IS DISTINCT FROM t.r.event_ts THEN 'event_ts' END) AS changed
  FROM payments s FULL JOIN (SELECT payment AS r FROM facts_copy WHERE payment.payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment.payment_id ORDER BY copy_id DESC) = 1) t ON s.payment_id = t.r.payment_id)
SELECT table_name, row_key, CASE WHEN missing THEN 'missing' WHEN extra THEN 'extra' ELSE 'changed' END AS difference,
       CASE WHEN NOT missing AND NOT extra THEN changed END AS changed_columns
FROM d WHERE missing OR extra OR changed <> ''
