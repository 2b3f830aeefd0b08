-- One dimension row per source row.
SELECT 'dim_customer' AS table_name, COUNT(*) AS rows_written FROM customers
UNION ALL SELECT 'dim_device', COUNT(*) FROM devices
UNION ALL SELECT 'dim_region', COUNT(*) FROM regions
UNION ALL SELECT 'dim_merchant', COUNT(*) FROM merchants
