-- Highest-seq keyed change per account; a key-changing update also deletes its before key.
WITH d AS (SELECT * FROM account_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
k AS (
  SELECT CASE WHEN op = 'D' THEN struct_extract("before", 'account_id') ELSE struct_extract("after", 'account_id') END AS account_id,
         seq, txn_id, op,
         CASE WHEN op = 'D' THEN NULL ELSE struct_extract("after", 'balance') END AS balance,
         CASE WHEN op = 'D' THEN NULL ELSE struct_extract("after", 'status') END AS status
  FROM d
  UNION ALL
  SELECT struct_extract("before", 'account_id'), seq, txn_id, 'D', NULL, NULL FROM d
  WHERE op = 'U' AND struct_extract("before", 'account_id') <> struct_extract("after", 'account_id'))
SELECT account_id, seq, txn_id, op, balance, status FROM k WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1
