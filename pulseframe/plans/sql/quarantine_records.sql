-- Rejected events per reason with a sample id.
WITH d AS (SELECT DISTINCT event_id, event_type, metadata_json FROM user_events),
r AS (
  SELECT event_id, 'unknown_event_type' AS reason FROM d
  WHERE lower(trim(event_type)) NOT IN ('login', 'view_home', 'view_merchant', 'add_payment_method', 'payment_initiated',
                                        'payment_success', 'payment_failed', 'purchase_completed', 'purchase_abandoned', 'logout')
  UNION ALL
  SELECT event_id, 'bad_json' FROM d WHERE metadata_json IS NOT NULL AND NOT json_valid(metadata_json))
SELECT reason, COUNT(DISTINCT event_id) AS rejected_events, MIN(event_id) AS sample_event_id FROM r GROUP BY 1
