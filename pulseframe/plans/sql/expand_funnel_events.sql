-- Seed funnel events per transaction by its status.
WITH s(st, event_type, off) AS (VALUES
  ('C', 'login', -4), ('C', 'view_merchant', -3), ('C', 'payment_initiated', -2), ('C', 'payment_success', -1),
  ('C', 'purchase_completed', 0),
  ('F', 'login', -4), ('F', 'view_merchant', -3), ('F', 'payment_initiated', -2), ('F', 'payment_failed', -1)),
t AS (SELECT *, CASE WHEN upper(trim(transaction_status)) IN ('COMPLETED', 'REFUNDED') THEN 'C'
                     WHEN upper(trim(transaction_status)) = 'FAILED' THEN 'F' END AS st FROM txns)
SELECT t.customer_id, 'sess_' || t.customer_id || '_' || CAST(floor(t.transaction_id / 5) AS BIGINT) AS session_id,
       1 + t.customer_id % 1200 AS device_id, s.event_type, t.merchant_id,
       CASE WHEN s.event_type IN ('payment_initiated', 'payment_success', 'payment_failed', 'purchase_completed')
            THEN t.transaction_id END AS transaction_id,
       t.event_ts + s.off * INTERVAL 1 SECOND AS event_ts,
       json_object('channel', t.channel, 'synthetic', true)::VARCHAR AS metadata_json
FROM t JOIN s ON s.st = t.st
