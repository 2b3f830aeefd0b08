-- One seed payment per transaction, 100 ms later.
SELECT transaction_id, customer_id,
       ['upi', 'card', 'netbanking', 'wallet', 'bnpl'][1 + transaction_id % 5] AS payment_method,
       CASE WHEN upper(trim(transaction_status)) = 'FAILED' THEN 'FAILED' ELSE 'SUCCESS' END AS payment_status,
       CASE WHEN upper(trim(transaction_status)) = 'FAILED'
            THEN ['INSUFFICIENT_FUNDS', 'BANK_TIMEOUT', 'RISK_DECLINED', 'INVALID_METHOD', 'NETWORK_ERROR'][1 + transaction_id % 5] END AS failure_reason,
       CAST(80 + transaction_id % 900 AS INTEGER) AS processor_latency_ms,
       event_ts + INTERVAL 100 MILLISECOND AS event_ts
FROM txns
