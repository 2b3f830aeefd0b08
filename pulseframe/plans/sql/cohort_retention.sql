-- Weekly retention of sign-up cohorts (weeks start on Monday).
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', event_ts) AS DATE) AS activity_week FROM user_events
  WHERE lower(event_type) IN ('login', 'payment_initiated', 'purchase_completed')),
c AS (SELECT customer_id, CAST(date_trunc('week', signup_ts) AS DATE) AS cohort_week FROM customers),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY 1),
g AS (
  SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, a.activity_week) / 7 AS INTEGER) AS weeks_since_signup,
         COUNT(*) AS active_customers
  FROM a JOIN c ON c.customer_id = a.customer_id
  WHERE a.activity_week >= c.cohort_week GROUP BY 1, 2)
SELECT g.cohort_week, g.weeks_since_signup, s.cohort_size, g.active_customers,
       ((20000 * g.active_customers + s.cohort_size) // (2 * s.cohort_size)) / 100.0 AS retention_pct
FROM g JOIN s ON s.cohort_week = g.cohort_week
