-- The ten highest-id LIVE orders of the replica with their age at 2026-03-28 23:59:59.
WITH d AS (SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
k AS (
  SELECT CASE WHEN op = 'D' THEN struct_extract("before", 'id') ELSE struct_extract("after", 'id') END AS key,
         seq, op, "after" AS image FROM d
  UNION ALL
  SELECT struct_extract("before", 'id'), seq, 'D', NULL FROM d
  WHERE op = 'U' AND struct_extract("before", 'id') <> struct_extract("after", 'id')),
w AS (SELECT * FROM k WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1),
rep AS (SELECT image.id AS id, image.status AS status, image.event_ts AS event_ts FROM w WHERE op <> 'D')
SELECT id, status, event_ts AS source_commit_ts, TIMESTAMP '2026-03-28 23:59:59' AS target_seen_ts,
       sign(m) * ((2 * abs(m) + 1000) // 2000) / 1000.0 AS lag_sec
FROM (SELECT *, date_diff('microsecond', event_ts, TIMESTAMP '2026-03-28 23:59:59') AS m FROM rep WHERE status = 'LIVE')
ORDER BY id DESC LIMIT 10
