-- Users and payments over the whole period at six grouping levels, each payment once.
WITH cust AS (
  SELECT c.customer_id, lower(trim(c.customer_segment)) AS customer_segment, r.country, r.city
  FROM customers c LEFT JOIN regions r ON r.region_id = c.region_id),
ev AS (
  SELECT DISTINCT e.event_id, e.customer_id, lower(e.event_type) AS t, d.device_type, d.os,
         cust.country, cust.city, cust.customer_segment
  FROM user_events e LEFT JOIN devices d ON d.device_id = e.device_id
  LEFT JOIN cust ON cust.customer_id = e.customer_id),
eg AS (
  SELECT CASE
           WHEN GROUPING(country, city, device_type, os, customer_segment) = 31 THEN ''
           WHEN GROUPING(country, city) = 1 AND GROUPING(device_type, os, customer_segment) = 7 THEN 'country'
           WHEN GROUPING(country, city) = 0 THEN 'country,city'
           WHEN GROUPING(device_type, os) = 1 THEN 'device_type'
           WHEN GROUPING(device_type, os) = 0 THEN 'device_type,os'
           ELSE 'customer_segment' END AS grouping_set,
         country, city, device_type, os, customer_segment,
         COUNT(DISTINCT CASE WHEN t IN ('login', 'payment_initiated', 'purchase_completed') THEN customer_id END) AS active_users,
         COUNT(DISTINCT CASE WHEN t = 'login' THEN customer_id END) AS login_users,
         COUNT(DISTINCT CASE WHEN t = 'purchase_completed' THEN customer_id END) AS converted_users
  FROM ev
  GROUP BY GROUPING SETS ((), (country), (country, city), (device_type), (device_type, os), (customer_segment))),
tev AS (SELECT DISTINCT event_id, transaction_id, device_id, event_ts FROM user_events
        WHERE transaction_id IS NOT NULL AND device_id IS NOT NULL),
first_dev AS (
  SELECT transaction_id, device_id FROM tev
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_ts, event_id) = 1),
pay AS (
  SELECT p.payment_id, upper(trim(p.payment_status)) AS s, d.device_type, d.os, cust.country, cust.city, cust.customer_segment
  FROM payments p LEFT JOIN first_dev f ON f.transaction_id = p.transaction_id
  LEFT JOIN devices d ON d.device_id = f.device_id
  LEFT JOIN cust ON cust.customer_id = p.customer_id),
pg AS (
  SELECT CASE
           WHEN GROUPING(country, city, device_type, os, customer_segment) = 31 THEN ''
           WHEN GROUPING(country, city) = 1 AND GROUPING(device_type, os, customer_segment) = 7 THEN 'country'
           WHEN GROUPING(country, city) = 0 THEN 'country,city'
           WHEN GROUPING(device_type, os) = 1 THEN 'device_type'
           WHEN GROUPING(device_type, os) = 0 THEN 'device_type,os'
           ELSE 'customer_segment' END AS grouping_set,
         country, city, device_type, os, customer_segment,
         COUNT(*) AS payment_attempts,
         SUM(CASE WHEN s = 'SUCCESS' THEN 1 ELSE 0 END)::BIGINT AS successful_payments
  FROM pay
  GROUP BY GROUPING SETS ((), (country), (country, city), (device_type), (device_type, os), (customer_segment))),
j AS (
  SELECT COALESCE(eg.grouping_set, pg.grouping_set) AS grouping_set,
         COALESCE(eg.country, pg.country) AS country, COALESCE(eg.city, pg.city) AS city,
         COALESCE(eg.device_type, pg.device_type) AS device_type, COALESCE(eg.os, pg.os) AS os,
         COALESCE(eg.customer_segment, pg.customer_segment) AS customer_segment,
         COALESCE(eg.active_users, 0) AS active_users, COALESCE(eg.login_users, 0) AS login_users,
         COALESCE(eg.converted_users, 0) AS converted_users,
         COALESCE(pg.payment_attempts, 0) AS payment_attempts, COALESCE(pg.successful_payments, 0) AS successful_payments
  FROM eg FULL OUTER JOIN pg
    ON eg.grouping_set = pg.grouping_set AND eg.country IS NOT DISTINCT FROM pg.country
   AND eg.city IS NOT DISTINCT FROM pg.city AND eg.device_type IS NOT DISTINCT FROM pg.device_type
   AND eg.os IS NOT DISTINCT FROM pg.os AND eg.customer_segment IS NOT DISTINCT FROM pg.customer_segment)
SELECT grouping_set, country, city, device_type, os, customer_segment, active_users, login_users, converted_users,
       CASE WHEN login_users = 0 THEN NULL
            ELSE ((20000 * converted_users + login_users) // (2 * login_users)) / 100.0 END AS conversion_rate_pct,
       payment_attempts, successful_payments,
       CASE WHEN payment_attempts = 0 THEN NULL
            ELSE ((20000 * successful_payments + payment_attempts) // (2 * payment_attempts)) / 100.0 END AS payment_success_rate_pct
FROM j
