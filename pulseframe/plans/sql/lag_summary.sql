-- Count, mean and maximum age of the transactions of the last two minutes.
WITH r AS (SELECT date_diff('microsecond', event_ts, TIMESTAMP '2026-03-28 23:59:59') AS m FROM txns
           WHERE event_ts > TIMESTAMP '2026-03-28 23:57:59'),
s AS (SELECT COUNT(*) AS n, SUM(m) AS sm, MAX(m) AS mx FROM r)
SELECT n AS recent_transactions,
       CASE WHEN n = 0 THEN NULL ELSE sign(sm) * ((2 * abs(sm) + n * 1000) // (2 * n * 1000)) / 1000.0 END AS avg_lag_sec,
       CASE WHEN n = 0 THEN NULL ELSE sign(mx) * ((2 * abs(mx) + 1000) // 2000) / 1000.0 END AS max_lag_sec
FROM s
