-- The ten regions with the highest gross value.
WITH g AS (
  SELECT r.region_id, r.city, CAST(SUM(t.amount) AS DECIMAL(22, 2)) AS v, COUNT(*) AS n
  FROM txns t JOIN customers c ON c.customer_id = t.customer_id
  JOIN regions r ON r.region_id = c.region_id GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY v DESC, region_id) AS INTEGER) AS rank, region_id, city,
       v AS gross_transaction_value, n AS transaction_count
FROM g QUALIFY rank <= 10
