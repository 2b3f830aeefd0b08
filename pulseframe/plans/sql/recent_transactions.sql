-- The 25 highest transaction ids.
SELECT transaction_id, customer_id, merchant_id, amount, transaction_status, channel, event_ts
FROM txns ORDER BY transaction_id DESC LIMIT 25
