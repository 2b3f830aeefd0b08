-- Row count per replicated table and change log.
SELECT 'regions' AS table_name, COUNT(*) AS rows_ FROM regions
UNION ALL SELECT 'customers', COUNT(*) FROM customers
UNION ALL SELECT 'merchants', COUNT(*) FROM merchants
UNION ALL SELECT 'devices', COUNT(*) FROM devices
UNION ALL SELECT 'accounts', COUNT(*) FROM accounts
UNION ALL SELECT 'txns', COUNT(*) FROM txns
UNION ALL SELECT 'payments', COUNT(*) FROM payments
UNION ALL SELECT 'user_events', COUNT(*) FROM user_events
UNION ALL SELECT 'account_changes', COUNT(*) FROM account_changes
UNION ALL SELECT 'order_changes', COUNT(*) FROM order_changes
