-- Retries and recoveries per day of each transaction's first attempt.
WITH p AS (SELECT *, upper(trim(payment_status)) AS s FROM payments),
t AS (
  SELECT transaction_id, COUNT(*) AS attempts, MIN(event_ts) AS first_ts,
         arg_min(s, (event_ts, payment_id)) AS first_status, arg_max(s, (event_ts, payment_id)) AS last_status
  FROM p GROUP BY 1),
g AS (
  SELECT CAST(first_ts AS DATE) AS metric_date, COUNT(*) AS transactions, SUM(attempts)::BIGINT AS attempts,
         SUM(CASE WHEN attempts > 1 THEN 1 ELSE 0 END)::BIGINT AS retried_transactions,
         SUM(CASE WHEN first_status = 'FAILED' THEN 1 ELSE 0 END)::BIGINT AS failed_first_transactions,
         SUM(CASE WHEN first_status = 'FAILED' AND last_status = 'SUCCESS' THEN 1 ELSE 0 END)::BIGINT AS recovered_transactions
  FROM t GROUP BY 1)
SELECT *, CASE WHEN failed_first_transactions = 0 THEN NULL
               ELSE ((20000 * recovered_transactions + failed_first_transactions) // (2 * failed_first_transactions)) / 100.0 END AS recovery_rate_pct
FROM g
