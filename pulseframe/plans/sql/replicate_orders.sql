-- Orders ledger from its whole change log, highest seq per id deciding.
WITH d AS (SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
k AS (
  SELECT CASE WHEN op = 'D' THEN struct_extract("before", 'id') ELSE struct_extract("after", 'id') END AS key,
         seq, op, "after" AS image FROM d
  UNION ALL
  SELECT struct_extract("before", 'id'), seq, 'D', NULL FROM d
  WHERE op = 'U' AND struct_extract("before", 'id') <> struct_extract("after", 'id')),
w AS (SELECT * FROM k WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
SELECT image.id, image.customer_id, image.amount, image.status, image.event_ts, image.created_at
FROM w WHERE op <> 'D'
