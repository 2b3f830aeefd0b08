-- City-day rows of the city segmentation without the date.
WITH ev AS (
  SELECT DISTINCT event_id, customer_id, CAST(event_ts AS DATE) AS d
  FROM user_events WHERE lower(event_type) IN ('login', 'payment_initiated', 'purchase_completed')),
g AS (
  SELECT ev.d, r.country, r.state, r.city,
         COUNT(p.payment_id) AS payment_attempts,
         SUM(CASE WHEN upper(trim(p.payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END)::BIGINT AS successful_payments
  FROM ev JOIN customers c ON c.customer_id = ev.customer_id
          JOIN regions r ON r.region_id = c.region_id
          LEFT JOIN payments p ON p.customer_id = ev.customer_id AND CAST(p.event_ts AS DATE) = ev.d
  GROUP BY 1, 2, 3, 4)
SELECT city, payment_attempts, successful_payments,
       CASE WHEN payment_attempts = 0 THEN NULL
            ELSE ((20000 * successful_payments + payment_attempts) // (2 * payment_attempts)) / 100.0 END AS payment_success_rate_pct
FROM g
