-- Rows and keys of every reference that point to nothing.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM user_events),
r AS (
  SELECT 'customers' AS table_name, 'region_id' AS column_name, x.region_id AS key, k.region_id IS NULL AS lost FROM customers x LEFT JOIN regions k ON k.region_id = x.region_id
  UNION ALL SELECT 'merchants' AS table_name, 'region_id' AS column_name, x.region_id AS key, k.region_id IS NULL AS lost FROM merchants x LEFT JOIN regions k ON k.region_id = x.region_id
  UNION ALL SELECT 'devices' AS table_name, 'customer_id' AS column_name, x.customer_id AS key, k.customer_id IS NULL AS lost FROM devices x LEFT JOIN customers k ON k.customer_id = x.customer_id
  UNION ALL SELECT 'accounts' AS table_name, 'customer_id' AS column_name, x.customer_id AS key, k.customer_id IS NULL AS lost FROM accounts x LEFT JOIN customers k ON k.customer_id = x.customer_id
  UNION ALL SELECT 'txns' AS table_name, 'customer_id' AS column_name, x.customer_id AS key, k.customer_id IS NULL AS lost FROM txns x LEFT JOIN customers k ON k.customer_id = x.customer_id
  UNION ALL SELECT 'payments' AS table_name, 'customer_id' AS column_name, x.customer_id AS key, k.customer_id IS NULL AS lost FROM payments x LEFT JOIN customers k ON k.customer_id = x.customer_id
  UNION ALL SELECT 'user_events' AS table_name, 'customer_id' AS column_name, x.customer_id AS key, k.customer_id IS NULL AS lost FROM e x LEFT JOIN customers k ON k.customer_id = x.customer_id
  UNION ALL SELECT 'txns' AS table_name, 'merchant_id' AS column_name, x.merchant_id AS key, k.merchant_id IS NULL AS lost FROM txns x LEFT JOIN merchants k ON k.merchant_id = x.merchant_id
  UNION ALL SELECT 'user_events' AS table_name, 'merchant_id' AS column_name, x.merchant_id AS key, k.merchant_id IS NULL AS lost FROM e x LEFT JOIN merchants k ON k.merchant_id = x.merchant_id
  UNION ALL SELECT 'user_events' AS table_name, 'device_id' AS column_name, x.device_id AS key, k.device_id IS NULL AS lost FROM e x LEFT JOIN devices k ON k.device_id = x.device_id
  UNION ALL SELECT 'payments' AS table_name, 'transaction_id' AS column_name, x.transaction_id AS key, k.transaction_id IS NULL AS lost FROM payments x LEFT JOIN txns k ON k.transaction_id = x.transaction_id
  UNION ALL SELECT 'user_events' AS table_name, 'transaction_id' AS column_name, x.transaction_id AS key, k.transaction_id IS NULL AS lost FROM e x LEFT JOIN txns k ON k.transaction_id = x.transaction_id)
SELECT table_name, column_name, count(key) AS checked_rows, count(key) FILTER (lost) AS orphan_rows,
       count(DISTINCT key) FILTER (lost) AS orphan_keys, min(key) FILTER (lost) AS sample_key
FROM r GROUP BY 1, 2
