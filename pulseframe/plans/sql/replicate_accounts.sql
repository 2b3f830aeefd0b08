-- Accounts snapshot plus every change after the load start, highest seq per key deciding.
WITH d AS (SELECT * FROM account_changes WHERE seq > 673920000000000000
           QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
k AS (
  SELECT CASE WHEN op = 'D' THEN struct_extract("before", 'account_id') ELSE struct_extract("after", 'account_id') END AS key,
         seq, op, "after" AS image FROM d
  UNION ALL
  SELECT struct_extract("before", 'account_id'), seq, 'D', NULL FROM d
  WHERE op = 'U' AND struct_extract("before", 'account_id') <> struct_extract("after", 'account_id')),
w AS (SELECT * FROM k WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
SELECT account_id, customer_id, account_type, balance, currency, opened_ts, status
FROM accounts WHERE account_id NOT IN (SELECT key FROM w)
UNION ALL
SELECT image.account_id, image.customer_id, image.account_type, image.balance, image.currency,
       image.opened_ts, image.status
FROM w WHERE op <> 'D'
