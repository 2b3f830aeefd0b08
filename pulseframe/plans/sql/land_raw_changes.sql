-- Captured change rows per source table and commit date, repeats included.
SELECT 'accounts' AS table_name, CAST(commit_ts AS DATE) AS commit_date, COUNT(*) AS rows_written FROM account_changes GROUP BY 2
UNION ALL
SELECT 'orders', CAST(commit_ts AS DATE), COUNT(*) FROM order_changes GROUP BY 2
