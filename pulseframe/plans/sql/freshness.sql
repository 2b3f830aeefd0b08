-- Newest event and its age in whole seconds, truncated toward zero, per fact table.
WITH m AS (
  SELECT 'user_events' AS table_name, MAX(event_ts) AS latest_event_ts FROM user_events
  UNION ALL SELECT 'transactions', MAX(event_ts) FROM txns
  UNION ALL SELECT 'payments', MAX(event_ts) FROM payments)
SELECT table_name, latest_event_ts,
       CAST(trunc(date_diff('microsecond', latest_event_ts, TIMESTAMP '2026-03-28 23:59:59') / 1000000.0) AS BIGINT) AS freshness_sec
FROM m
