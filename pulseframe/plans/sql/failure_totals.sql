-- Failed attempts per reason over the whole period.
SELECT COALESCE(failure_reason, 'UNKNOWN') AS failure_reason, COUNT(*) AS failed_payments
FROM payments WHERE upper(trim(payment_status)) = 'FAILED' GROUP BY 1
