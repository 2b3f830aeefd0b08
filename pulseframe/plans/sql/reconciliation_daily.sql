-- Daily control totals of transactions.
SELECT CAST(event_ts AS DATE) AS metric_date,
       COUNT(*) AS transaction_count,
       CAST(SUM(amount) AS DECIMAL(22, 2)) AS gross_transaction_value,
       SUM(CASE WHEN upper(trim(transaction_status)) = 'COMPLETED' THEN 1 ELSE 0 END)::BIGINT AS completed_transactions,
       SUM(CASE WHEN upper(trim(transaction_status)) = 'FAILED' THEN 1 ELSE 0 END)::BIGINT AS failed_transactions
FROM txns GROUP BY 1
