-- Count, mean and maximum age of LIVE orders of the last minute.
WITH d AS (SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
k AS (
  SELECT CASE WHEN op = 'D' THEN struct_extract("before", 'id') ELSE struct_extract("after", 'id') END AS key,
         seq, op, "after" AS image FROM d
  UNION ALL
  SELECT struct_extract("before", 'id'), seq, 'D', NULL FROM d
  WHERE op = 'U' AND struct_extract("before", 'id') <> struct_extract("after", 'id')),
w AS (SELECT * FROM k WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1),
rep AS (SELECT image.id AS id, image.status AS status, image.event_ts AS event_ts FROM w WHERE op <> 'D')
, r AS (SELECT date_diff('microsecond', event_ts, TIMESTAMP '2026-03-28 23:59:59') AS m FROM rep
          WHERE status = 'LIVE' AND event_ts > TIMESTAMP '2026-03-28 23:58:59'),
s AS (SELECT COUNT(*) AS n, SUM(m) AS sm, MAX(m) AS mx FROM r)
SELECT n AS live_rows,
       CASE WHEN n = 0 THEN NULL ELSE sign(sm) * ((2 * abs(sm) + n * 1000) // (2 * n * 1000)) / 1000.0 END AS avg_lag_sec,
       CASE WHEN n = 0 THEN NULL ELSE sign(mx) * ((2 * abs(mx) + 1000) // 2000) / 1000.0 END AS max_lag_sec
FROM s
