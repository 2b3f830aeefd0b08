-- Deliveries and repeated rows of every feed by day.
WITH f AS (
  SELECT 'user_events' AS feed, event_id AS id, event_ts AS ts FROM user_events
  UNION ALL SELECT 'account_changes', seq, commit_ts FROM account_changes
  UNION ALL SELECT 'order_changes', seq, commit_ts FROM order_changes
  UNION ALL SELECT 'fact_changes', seq, commit_ts FROM fact_changes
  UNION ALL SELECT 'task_reports', report_id, reported_ts FROM task_reports),
e AS (SELECT feed, id, count(*) AS times, min(ts)::DATE AS feed_date FROM f GROUP BY ALL)
SELECT feed, feed_date, sum(times)::BIGINT AS deliveries, count(*) AS distinct_rows, count(*) FILTER (times > 1) AS repeated_rows,
       floor((20000 * count(*) FILTER (times > 1) + count(*))::DOUBLE / (2 * count(*))) / 100 AS repeated_share_pct, max(times) AS most_deliveries
FROM e GROUP BY feed, feed_date
