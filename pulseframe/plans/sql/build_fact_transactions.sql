-- One row per transaction with its date, normalised status, region and merchant category.
SELECT t.transaction_id, CAST(t.event_ts AS DATE) AS transaction_date, t.customer_id, t.merchant_id, t.amount,
       t.currency, upper(trim(t.transaction_status)) AS transaction_status, t.channel, t.event_ts, t.created_ts,
       c.region_id, m.merchant_category
FROM txns t LEFT JOIN customers c ON c.customer_id = t.customer_id
LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
