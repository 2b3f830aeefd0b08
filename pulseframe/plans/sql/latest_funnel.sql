-- The latest day's funnel counts as five rows.
WITH last AS (SELECT MAX(CAST(event_ts AS DATE)) AS d FROM user_events),
steps(step_no, step) AS (VALUES (1, 'login'), (2, 'view_merchant'), (3, 'payment_initiated'),
                                (4, 'payment_success'), (5, 'purchase_completed'))
SELECT s.step_no, s.step,
       (SELECT COUNT(DISTINCT session_id) FROM user_events u
        WHERE CAST(u.event_ts AS DATE) = last.d AND lower(u.event_type) = s.step) AS sessions
FROM steps s, last WHERE last.d IS NOT NULL
