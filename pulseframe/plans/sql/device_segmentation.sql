-- Device segmentation as plain row-level joins: conversion by event device, payments by linked events.
WITH ev AS (
  SELECT DISTINCT event_id, customer_id, device_id, transaction_id, lower(event_type) AS t,
         CAST(event_ts AS DATE) AS d
  FROM user_events),
a AS (
  SELECT ev.d AS metric_date, dv.device_type, dv.os,
         COUNT(DISTINCT CASE WHEN ev.t = 'login' THEN ev.customer_id END) AS login_users,
         COUNT(DISTINCT CASE WHEN ev.t = 'purchase_completed' THEN ev.customer_id END) AS converted_users
  FROM ev LEFT JOIN devices dv ON dv.device_id = ev.device_id
  GROUP BY 1, 2, 3),
b AS (
  SELECT CAST(p.event_ts AS DATE) AS metric_date, dv.device_type, dv.os,
         COUNT(*) AS payment_attempts,
         SUM(CASE WHEN upper(trim(p.payment_status)) = 'SUCCESS' THEN 1 ELSE 0 END)::BIGINT AS successful_payments
  FROM payments p
  LEFT JOIN ev ON ev.transaction_id = p.transaction_id
  LEFT JOIN devices dv ON dv.device_id = ev.device_id
  GROUP BY 1, 2, 3)
SELECT a.metric_date, a.device_type, a.os, a.login_users, a.converted_users,
       CASE WHEN a.login_users = 0 THEN NULL
            ELSE ((20000 * a.converted_users + a.login_users) // (2 * a.login_users)) / 100.0 END AS conversion_rate_pct,
       b.payment_attempts, b.successful_payments,
       CASE WHEN b.payment_attempts = 0 THEN NULL
            ELSE ((20000 * b.successful_payments + b.payment_attempts) // (2 * b.payment_attempts)) / 100.0 END AS payment_success_rate_pct
FROM a LEFT JOIN b ON a.metric_date = b.metric_date AND a.device_type = b.device_type AND a.os = b.os
