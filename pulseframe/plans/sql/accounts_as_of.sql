-- Accounts at log position 712800000000000000 with whole transactions only.
WITH a AS (SELECT * FROM account_changes WHERE seq > 673920000000000000 AND seq <= 712800000000000000
           QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
o AS (SELECT * FROM order_changes WHERE seq > 673920000000000000 AND seq <= 712800000000000000
      QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
allr AS (SELECT seq, txn_id, txn_size FROM a UNION ALL SELECT seq, txn_id, txn_size FROM o),
inc AS (SELECT txn_id, MIN(seq) AS f FROM allr GROUP BY txn_id HAVING COUNT(*) < MAX(txn_size)),
cut AS (SELECT COALESCE(MIN(f), 9223372036854775807) AS c FROM inc),
ka AS (
  SELECT CASE WHEN op = 'D' THEN struct_extract("before", 'account_id') ELSE struct_extract("after", 'account_id') END AS key,
         seq, op, "after" AS image FROM a, cut WHERE seq < cut.c
  UNION ALL
  SELECT struct_extract("before", 'account_id'), seq, 'D', NULL FROM a, cut
  WHERE seq < cut.c AND op = 'U' AND struct_extract("before", 'account_id') <> struct_extract("after", 'account_id')),
wa AS (SELECT * FROM ka WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1),
ko AS (
  SELECT CASE WHEN op = 'D' THEN struct_extract("before", 'id') ELSE struct_extract("after", 'id') END AS key,
         seq, op, "after" AS image FROM o, cut WHERE seq < cut.c
  UNION ALL
  SELECT struct_extract("before", 'id'), seq, 'D', NULL FROM o, cut
  WHERE seq < cut.c AND op = 'U' AND struct_extract("before", 'id') <> struct_extract("after", 'id')),
wo AS (SELECT * FROM ko WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1),
acc AS (
  SELECT account_id, customer_id, account_type, balance, currency, opened_ts, status, CAST(NULL AS BIGINT) AS last_seq
  FROM accounts WHERE account_id NOT IN (SELECT key FROM wa)
  UNION ALL
  SELECT image.account_id, image.customer_id, image.account_type, image.balance, image.currency,
         image.opened_ts, image.status, seq FROM wa WHERE op <> 'D'),
ord AS (
  SELECT image.id, image.customer_id, image.amount, image.status, image.event_ts, image.created_at, seq AS last_seq
  FROM wo WHERE op <> 'D')
SELECT account_id, customer_id, account_type, balance, currency, opened_ts, status FROM acc
