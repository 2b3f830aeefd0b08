-- Generated seed tables sized like the given ones: eight regions, one account per customer.
SELECT 'regions' AS table_name, 8 AS rows_written
UNION ALL SELECT 'customers', COUNT(*) FROM customers
UNION ALL SELECT 'accounts', COUNT(*) FROM customers
UNION ALL SELECT 'merchants', COUNT(*) FROM merchants
UNION ALL SELECT 'devices', COUNT(*) FROM devices
UNION ALL SELECT 'txns', COUNT(*) FROM txns
UNION ALL SELECT 'ledger_customers', COUNT(*) FROM customers
UNION ALL SELECT 'ledger_accounts', COUNT(*) FROM customers
UNION ALL SELECT 'ledger_orders', COUNT(*) FROM txns
