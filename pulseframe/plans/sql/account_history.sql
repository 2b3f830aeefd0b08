-- Versions of every account since the load; a version ends where the next change of its account begins.
WITH c AS (SELECT DISTINCT ON (seq) * FROM account_changes WHERE seq > 673920000000000000),
k AS (
  SELECT account_id AS key, 673920000000000000 AS seq, TIMESTAMP '2026-03-20 00:00:00' AS ts,
         struct_pack(account_id, customer_id, account_type, balance, currency, opened_ts, status) AS image FROM accounts
  UNION ALL
  SELECT struct_extract("after", 'account_id'), seq, commit_ts, "after" FROM c WHERE op <> 'D'
  UNION ALL
  SELECT struct_extract("before", 'account_id'), seq, commit_ts, NULL FROM c
  WHERE op = 'D' OR (op = 'U' AND struct_extract("before", 'account_id') <> struct_extract("after", 'account_id'))),
v AS (SELECT *, lead(seq) OVER w AS to_seq, lead(ts) OVER w AS to_ts FROM k WHERE key IS NOT NULL WINDOW w AS (PARTITION BY key ORDER BY seq))
SELECT key AS account_id, seq AS valid_from_seq, to_seq AS valid_to_seq, ts AS valid_from_ts, to_ts AS valid_to_ts,
       image.customer_id, image.account_type, image.balance, image.currency, image.opened_ts, image.status
FROM v WHERE image IS NOT NULL
