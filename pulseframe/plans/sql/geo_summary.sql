-- Per city: summed daily users and the unweighted mean of daily rates over every event type.
WITH ev AS (SELECT DISTINCT event_id, customer_id, CAST(event_ts AS DATE) AS d FROM user_events),
g AS (
  SELECT ev.d, r.country, r.state, r.city,
         COUNT(DISTINCT ev.customer_id) AS active_users,
         COUNT(p.payment_id) AS a,
         SUM(CASE WHEN upper(trim(p.payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END) AS s
  FROM ev JOIN customers c ON c.customer_id = ev.customer_id
          JOIN regions r ON r.region_id = c.region_id
          LEFT JOIN payments p ON p.customer_id = ev.customer_id AND CAST(p.event_ts AS DATE) = ev.d
  GROUP BY 1, 2, 3, 4)
SELECT country, state, city, SUM(active_users)::BIGINT AS active_users,
       AVG(CASE WHEN a = 0 THEN NULL ELSE ((20000 * s + a) // (2 * a)) / 100.0 END) AS avg_payment_success_rate_pct
FROM g GROUP BY 1, 2, 3
