-- Each TXN order debits every snapshot account of its customer.
WITH o AS (SELECT struct_extract("after", 'customer_id') AS customer_id, struct_extract("after", 'amount') AS amount
           FROM order_changes WHERE op = 'I' AND struct_extract("after", 'status') = 'TXN'
           QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
g AS (SELECT customer_id, COUNT(*) AS n, SUM(amount) AS s FROM o GROUP BY 1)
SELECT a.account_id, a.customer_id, COALESCE(g.n, 0) AS debited_orders,
       CAST(COALESCE(g.s, 0) AS DECIMAL(22, 2)) AS total_debit,
       CAST(a.balance - COALESCE(g.s, 0) AS DECIMAL(22, 2)) AS new_balance
FROM accounts a LEFT JOIN g ON g.customer_id = a.customer_id
