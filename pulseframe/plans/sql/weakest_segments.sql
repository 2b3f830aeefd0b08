-- Per day, the five regions with the lowest payment success rate.
WITH g AS (
  SELECT CAST(p.event_ts AS DATE) AS metric_date, r.region_id, r.city, COUNT(*) AS payment_attempts,
         SUM(CASE WHEN upper(trim(p.payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END) AS s
  FROM payments p JOIN customers c ON c.customer_id = p.customer_id
  JOIN regions r ON r.region_id = c.region_id GROUP BY 1, 2, 3),
rated AS (SELECT *, ((20000 * s + payment_attempts) // (2 * payment_attempts)) / 100.0 AS success_rate_pct FROM g)
SELECT metric_date, CAST(row_number() OVER (PARTITION BY metric_date ORDER BY success_rate_pct, region_id) AS INTEGER) AS rank,
       region_id, city, payment_attempts, success_rate_pct
FROM rated QUALIFY rank <= 5
