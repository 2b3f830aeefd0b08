-- Every source table loads whole, repeated rows included.
SELECT 'regions' AS table_name, COUNT(*) AS rows_loaded, 'loaded' AS status FROM regions
UNION ALL SELECT 'customers', COUNT(*), 'loaded' FROM customers
UNION ALL SELECT 'merchants', COUNT(*), 'loaded' FROM merchants
UNION ALL SELECT 'devices', COUNT(*), 'loaded' FROM devices
UNION ALL SELECT 'accounts', COUNT(*), 'loaded' FROM accounts
UNION ALL SELECT 'txns', COUNT(*), 'loaded' FROM txns
UNION ALL SELECT 'payments', COUNT(*), 'loaded' FROM payments
UNION ALL SELECT 'user_events', COUNT(*), 'loaded' FROM user_events
