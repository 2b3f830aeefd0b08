-- Commit-to-apply and commit-to-capture latency per 10-second period of the last five minutes.
WITH c AS (
  SELECT seq, commit_ts, capture_ts, apply_ts FROM account_changes
  UNION ALL SELECT seq, commit_ts, capture_ts, apply_ts FROM order_changes),
d AS (SELECT * FROM c WHERE apply_ts IS NOT NULL AND apply_ts > TIMESTAMP '2026-03-28 23:54:59'
      AND apply_ts <= TIMESTAMP '2026-03-28 23:59:59'
      QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
g AS (
  SELECT time_bucket(INTERVAL 10 SECOND, apply_ts) AS period_start, COUNT(*) AS n,
         SUM(date_diff('microsecond', commit_ts, apply_ts)) AS ts, MAX(date_diff('microsecond', commit_ts, apply_ts)) AS tm,
         SUM(date_diff('microsecond', commit_ts, capture_ts)) AS ss, COUNT(capture_ts) AS sn
  FROM d GROUP BY 1)
SELECT period_start, n AS changes,
       sign(ts) * ((2 * abs(ts) + n * 1000) // (2 * n * 1000)) / 1000.0 AS avg_target_latency_sec,
       sign(tm) * ((2 * abs(tm) + 1000) // 2000) / 1000.0 AS max_target_latency_sec,
       CASE WHEN sn = 0 THEN NULL ELSE sign(ss) * ((2 * abs(ss) + sn * 1000) // (2 * sn * 1000)) / 1000.0 END AS avg_source_latency_sec
FROM g
