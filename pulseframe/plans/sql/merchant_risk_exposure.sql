-- Value, transactions and payment failures per day and merchant risk tier.
WITH tx AS (SELECT CAST(event_ts AS DATE) AS d, merchant_id, COUNT(*) AS n, SUM(amount) AS v FROM txns GROUP BY 1, 2),
pay AS (
  SELECT CAST(p.event_ts AS DATE) AS d, t.merchant_id, COUNT(*) AS a,
         SUM(CASE WHEN upper(trim(p.payment_status)) = 'FAILED' THEN 1 ELSE 0 END) AS f
  FROM payments p JOIN txns t ON t.transaction_id = p.transaction_id GROUP BY 1, 2),
j AS (SELECT COALESCE(tx.d, pay.d) AS d, COALESCE(tx.merchant_id, pay.merchant_id) AS merchant_id,
             tx.n, tx.v, pay.a, pay.f
      FROM tx FULL OUTER JOIN pay ON tx.d = pay.d AND tx.merchant_id = pay.merchant_id),
g AS (
  SELECT j.d AS metric_date, lower(trim(m.risk_tier)) AS risk_tier,
         COALESCE(SUM(j.n), 0)::BIGINT AS transaction_count, CAST(COALESCE(SUM(j.v), 0) AS DECIMAL(22, 2)) AS gross_transaction_value,
         COALESCE(SUM(j.a), 0)::BIGINT AS payment_attempts, COALESCE(SUM(j.f), 0)::BIGINT AS failed_payments
  FROM j JOIN merchants m ON m.merchant_id = j.merchant_id GROUP BY 1, 2)
SELECT *, CASE WHEN payment_attempts = 0 THEN NULL
               ELSE ((20000 * failed_payments + payment_attempts) // (2 * payment_attempts)) / 100.0 END AS failure_rate_pct
FROM g
