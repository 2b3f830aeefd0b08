-- Sessions per funnel step and the loss from the step before.
WITH steps(step_no, step) AS (VALUES (1, 'login'), (2, 'view_merchant'), (3, 'payment_initiated'),
                                     (4, 'payment_success'), (5, 'purchase_completed')),
dates AS (SELECT DISTINCT CAST(event_ts AS DATE) AS d FROM user_events),
c AS (
  SELECT dates.d, s.step_no, s.step,
         (SELECT COUNT(DISTINCT session_id) FROM user_events u
          WHERE CAST(u.event_ts AS DATE) = dates.d AND lower(u.event_type) = s.step) AS sessions
  FROM dates, steps s),
l AS (SELECT *, lag(sessions) OVER (PARTITION BY d ORDER BY step_no) AS prev FROM c)
SELECT d AS metric_date, CAST(step_no AS INTEGER) AS step_no, step, sessions, prev - sessions AS lost_sessions,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE sign(prev - sessions) * ((20000 * abs(prev - sessions) + prev) // (2 * prev)) / 100.0 END AS drop_pct
FROM l
