-- Longest stretches of a balance below zero; consecutive rows of an account share the number of earlier rows that were not.
WITH c AS (SELECT DISTINCT ON (seq) * FROM account_changes WHERE seq > 673920000000000000),
k AS (
  SELECT account_id AS key, 673920000000000000 AS seq, TIMESTAMP '2026-03-20 00:00:00' AS ts, NULL AS txn_id, balance FROM accounts
  UNION ALL
  SELECT struct_extract("after", 'account_id'), seq, commit_ts, txn_id, struct_extract("after", 'balance') FROM c WHERE op <> 'D'
  UNION ALL
  SELECT struct_extract("before", 'account_id'), seq, commit_ts, txn_id, NULL FROM c
  WHERE op = 'D' OR (op = 'U' AND struct_extract("before", 'account_id') <> struct_extract("after", 'account_id'))),
v AS (
  SELECT *, coalesce(balance < 0, false) AS below, count(*) FILTER (NOT coalesce(balance < 0, false)) OVER w AS island,
         lead(seq) OVER w AS next_seq, lead(ts) OVER w AS next_ts
  FROM k WHERE key IS NOT NULL WINDOW w AS (PARTITION BY key ORDER BY seq)),
o AS (
  SELECT txn_id, min(struct_extract("after", 'id')) AS order_id FROM order_changes
  WHERE op = 'I' AND struct_extract("after", 'status') = 'TXN' GROUP BY txn_id),
s AS (
  SELECT key, min(seq) AS from_seq, min(ts) AS from_ts, arg_max(struct_pack(s := next_seq, t := next_ts), seq) AS ended,
         min(balance) AS lowest_balance, arg_min(struct_pack(t := txn_id), seq) AS cause
  FROM v WHERE below GROUP BY key, island)
SELECT key AS account_id, from_seq, from_ts, ended.s AS to_seq, ended.t AS to_ts, lowest_balance, order_id
FROM s LEFT JOIN o ON o.txn_id = s.cause.t
