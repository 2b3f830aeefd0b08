-- Per replicated table: distinct changes by operation, applied and pending, and commit times.
WITH c AS (
  SELECT 'accounts' AS table_name, seq, op, apply_ts, commit_ts FROM account_changes
  UNION ALL SELECT 'orders', seq, op, apply_ts, commit_ts FROM order_changes),
d AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY table_name, seq ORDER BY seq) = 1)
SELECT table_name, COUNT(*) AS changes,
       SUM(CASE WHEN op = 'I' THEN 1 ELSE 0 END)::BIGINT AS inserts,
       SUM(CASE WHEN op = 'U' THEN 1 ELSE 0 END)::BIGINT AS updates,
       SUM(CASE WHEN op = 'D' THEN 1 ELSE 0 END)::BIGINT AS deletes,
       COUNT(apply_ts) AS applied_changes,
       SUM(CASE WHEN apply_ts IS NULL THEN 1 ELSE 0 END)::BIGINT AS pending_changes,
       MIN(CASE WHEN seq > 673920000000000000 THEN commit_ts END) AS cdc_start_ts,
       MIN(commit_ts) AS first_commit_ts, MAX(commit_ts) AS last_commit_ts
FROM d GROUP BY 1
