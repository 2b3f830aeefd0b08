-- Daily payment attempts and latency by method.
SELECT CAST(CAST(event_ts AS DATE) AS TIMESTAMP) AS period_start, payment_method,
       COUNT(*) AS sum_attempts, AVG(processor_latency_ms) AS avg_processor_latency_ms,
       MIN(processor_latency_ms) AS min_processor_latency_ms, MAX(processor_latency_ms) AS max_processor_latency_ms
FROM payments GROUP BY 1, 2
