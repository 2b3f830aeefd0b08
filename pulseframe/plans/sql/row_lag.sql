-- The ten highest-id transactions of the last two minutes with their age when polled.
SELECT transaction_id, transaction_status, channel, amount, event_ts AS source_event_ts,
       TIMESTAMP '2026-03-28 23:59:59' AS target_seen_ts,
       sign(m) * ((2 * abs(m) + 1000) // 2000) / 1000.0 AS lag_sec
FROM (SELECT *, date_diff('microsecond', event_ts, TIMESTAMP '2026-03-28 23:59:59') AS m FROM txns
      WHERE event_ts > TIMESTAMP '2026-03-28 23:57:59')
ORDER BY transaction_id DESC LIMIT 10
