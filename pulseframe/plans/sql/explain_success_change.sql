-- Contribution of each segment to the change of the daily payment success rate.
WITH p AS (
  SELECT CAST(p.event_ts AS DATE) AS d, upper(trim(payment_status)) = 'SUCCESS' AS ok, payment_method, city, merchant_category
  FROM payments p LEFT JOIN customers c ON c.customer_id = p.customer_id LEFT JOIN regions r ON r.region_id = c.region_id
  LEFT JOIN txns t ON t.transaction_id = p.transaction_id LEFT JOIN merchants m ON m.merchant_id = t.merchant_id),
s AS (
  SELECT d, 'payment_method' AS dimension, payment_method AS segment, count(*) AS n, count(*) FILTER (ok) AS ok FROM p GROUP BY ALL
  UNION ALL SELECT d, 'city', city, count(*), count(*) FILTER (ok) FROM p GROUP BY ALL
  UNION ALL SELECT d, 'merchant_category', merchant_category, count(*), count(*) FILTER (ok) FROM p GROUP BY ALL),
a AS (SELECT d, count(*) AS n, count(*) FILTER (ok) AS ok FROM p GROUP BY 1),
days AS (SELECT a.d, a.n, b.d AS before_d, b.n AS before_n, b.ok / b.n AS before_rate FROM a JOIN a b ON b.d = a.d - 1),
keys AS (SELECT DISTINCT days.*, s.dimension, s.segment FROM days JOIN s ON s.d IN (days.d, days.before_d))
SELECT k.d AS metric_date, k.dimension, k.segment, coalesce(x.n, 0) AS attempts, coalesce(y.n, 0) AS previous_attempts,
       round(100 * (coalesce(x.ok - x.n * before_rate, 0) / k.n - coalesce(y.ok - y.n * before_rate, 0) / k.before_n), 6) AS contribution_pp
FROM keys k
LEFT JOIN s x ON x.d = k.d AND x.dimension = k.dimension AND x.segment IS NOT DISTINCT FROM k.segment
LEFT JOIN s y ON y.d = k.before_d AND y.dimension = k.dimension AND y.segment IS NOT DISTINCT FROM k.segment
