-- Daily totals of the facts after every change of the log; the highest log position of a row decides.
WITH changes AS (SELECT DISTINCT ON (seq) * FROM fact_changes),
txn_rows AS (
    SELECT transaction_id AS k, -1 AS seq, struct_pack(ts := event_ts, amount := amount) AS r FROM txns
    UNION ALL SELECT txn_after.transaction_id, seq, struct_pack(ts := txn_after.event_ts, amount := txn_after.amount)
    FROM changes WHERE op <> 'D' AND txn_after IS NOT NULL
    UNION ALL SELECT txn_before.transaction_id, seq, NULL FROM changes WHERE txn_before IS NOT NULL
        AND (op = 'D' OR (op = 'U' AND txn_before.transaction_id <> txn_after.transaction_id))),
payment_rows AS (
    SELECT payment_id AS k, -1 AS seq, struct_pack(ts := event_ts, status := payment_status) AS r FROM payments
    UNION ALL SELECT payment_after.payment_id, seq, struct_pack(ts := payment_after.event_ts, status := payment_after.payment_status)
    FROM changes WHERE op <> 'D' AND payment_after IS NOT NULL
    UNION ALL SELECT payment_before.payment_id, seq, NULL FROM changes WHERE payment_before IS NOT NULL
        AND (op = 'D' OR (op = 'U' AND payment_before.payment_id <> payment_after.payment_id))),
event_rows AS (
    SELECT event_id AS k, -1 AS seq, struct_pack(ts := event_ts, kind := event_type, who := customer_id) AS r FROM user_events
    UNION ALL SELECT event_after.event_id, seq, struct_pack(ts := event_after.event_ts, kind := event_after.event_type, who := event_after.customer_id)
    FROM changes WHERE op <> 'D' AND event_after IS NOT NULL
    UNION ALL SELECT event_before.event_id, seq, NULL FROM changes WHERE event_before IS NOT NULL
        AND (op = 'D' OR (op = 'U' AND event_before.event_id <> event_after.event_id))),
t AS (SELECT CAST(r.ts AS DATE) AS d, count(*) AS n, sum(r.amount) AS v
      FROM (SELECT * FROM txn_rows QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1) WHERE r.ts IS NOT NULL GROUP BY 1),
p AS (SELECT CAST(r.ts AS DATE) AS d, count(*) AS n, count(*) FILTER (upper(trim(r.status)) = 'SUCCESS') AS ok
      FROM (SELECT * FROM payment_rows QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1) WHERE r.ts IS NOT NULL GROUP BY 1),
e AS (SELECT CAST(r.ts AS DATE) AS d,
             count(DISTINCT r.who) FILTER (lower(trim(r.kind)) IN ('login', 'payment_initiated', 'purchase_completed')) AS n
      FROM (SELECT * FROM event_rows QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1) WHERE r.ts IS NOT NULL GROUP BY 1)
SELECT d AS metric_date, nullif(e.n, 0) AS daily_active_users, t.n AS transaction_count, CAST(t.v AS DECIMAL(22, 2)) AS gross_transaction_value,
       p.n AS payment_attempts, p.ok AS successful_payments,
       ((20000 * p.ok + p.n) // (2 * p.n)) / 100.0 AS payment_success_rate_pct
FROM t FULL JOIN p USING (d) FULL JOIN e USING (d)
