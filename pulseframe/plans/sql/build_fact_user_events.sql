-- One row per distinct event with region and device attributes.
WITH ev AS (SELECT DISTINCT event_id, customer_id, session_id, device_id, event_type, merchant_id,
                            transaction_id, event_ts FROM user_events)
SELECT ev.event_id, CAST(ev.event_ts AS DATE) AS event_date, ev.customer_id, ev.session_id, ev.device_id,
       lower(trim(ev.event_type)) AS event_type, ev.merchant_id, ev.transaction_id, ev.event_ts,
       c.region_id, d.device_type, d.os
FROM ev LEFT JOIN customers c ON c.customer_id = ev.customer_id
LEFT JOIN devices d ON d.device_id = ev.device_id
