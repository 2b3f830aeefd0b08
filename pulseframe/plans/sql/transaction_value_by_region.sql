-- Gross value and count per region of the transacting customer.
SELECT r.region_id, r.country, r.state, r.city, COUNT(*) AS transaction_count,
       CAST(SUM(t.amount) AS DECIMAL(22, 2)) AS gross_transaction_value
FROM txns t LEFT JOIN customers c ON c.customer_id = t.customer_id
LEFT JOIN regions r ON r.region_id = c.region_id
GROUP BY 1, 2, 3, 4
