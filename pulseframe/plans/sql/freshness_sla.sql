-- Freshness per fact table against the 300-second SLA.
WITH m AS (
  SELECT 'user_events' AS table_name, MAX(event_ts) AS t FROM user_events
  UNION ALL SELECT 'transactions', MAX(event_ts) FROM txns
  UNION ALL SELECT 'payments', MAX(event_ts) FROM payments),
f AS (SELECT table_name, CAST(trunc(date_diff('microsecond', t, TIMESTAMP '2026-03-28 23:59:59') / 1000000.0) AS BIGINT) AS s FROM m)
SELECT table_name, s AS freshness_sec,
       sign(s) * ((200 * abs(s) + 60) // 120) / 100.0 AS freshness_min,
       s < 300 AS sla_met, s > 300 AS alert
FROM f
