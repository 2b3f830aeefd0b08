"""Planted faults are reported; snapshots and answers carry their metrics' rows."""

import json
from datetime import timedelta
from decimal import Decimal
from pulseframe.plans import health, kpis
from rows import event, payment, table, ts, txn

AS_OF = "2026-03-28 23:59:59"


def _clocks(spark, rows):
    return spark.createDataFrame(
        rows, "seq long, op string, commit_ts timestamp_ntz, capture_ts timestamp_ntz, apply_ts timestamp_ntz"
    )


REPORT = "report_id long, task_id long, reported_ts timestamp_ntz, task_status string"


def alerts(spark, reports, clocks, events, txns, payments, copies):
    copy = f"copy_id long, txn {table(spark, 'txns', []).schema.simpleString()}, payment {table(spark, 'payments', []).schema.simpleString()}"
    copies = spark.createDataFrame([(i, *c) for i, c in enumerate(copies)], copy)
    args = (spark.createDataFrame(reports, REPORT), _clocks(spark, clocks), table(spark, "user_events", events),
            table(spark, "txns", txns), table(spark, "payments", payments), copies)
    return {r.rule: (r.value, r.firing) for r in health.evaluate_alerts(*args, AS_OF).collect()}


def applied(delays, end="2026-03-28 23:59:59"):
    """A change applied at the end of each of the last minutes, newest first, after the given delays in seconds."""
    last = ts(end)
    times = [last - timedelta(minutes=i) for i in range(len(delays))]
    return [(i, "U", t - timedelta(seconds=d), t, t) for i, (t, d) in enumerate(zip(times, delays))]


def test_alerts_fire_on_planted_faults(spark):
    x = txn(1, 1, "COMPLETED", "2026-03-28 23:40:00")
    got = alerts(
        spark,
        [(1, 7, ts("2026-03-28 10:00:00"), "running"), (2, 7, ts("2026-03-28 11:00:00"), "Failed"), (3, 8, ts("2026-03-28 11:00:00"), " Running")],
        applied([61, 90, 90, 90, 90]),
        [event(1, 1, "login", AS_OF), event(2, 1, "no such type", AS_OF), event(2, 1, "no such type", AS_OF)],
        [x, txn(2, 1, "FAILED", AS_OF)],
        [payment(1, 1, "SUCCESS", "2026-03-28 23:50:00")],
        [(tuple(x.values()), None)],
    )
    assert got == {"task_status": (1, True), "latency": (61, True), "freshness": (599, True),
                   "reconciliation": (2, True), "failed_records": (1, True)}


def test_old_or_short_breaches_stay_quiet_and_empty_tables_give_no_value(spark):
    old = applied([600] * 5, end="2026-03-01 12:00:00")
    got = alerts(spark, [], old, [], [], [], [])
    assert set(got.values()) == {(None, None)} and len(got) == 5
    assert alerts(spark, [], applied([600, 600, 10, 600, 600]), [], [], [], [])["latency"] == (10, False)


def test_reconcile_reports_differences_and_one_sided_days(spark):
    source = table(spark, "txns", [txn(1, 1, "COMPLETED", "2026-03-27 10:00:00", "5.00"),
                                   txn(2, 1, "FAILED", "2026-03-28 10:00:00", "6.00")])
    target = table(spark, "txns", [txn(1, 1, "completed", "2026-03-27 10:00:00", "5.50")])
    rows = {(r.metric_date.isoformat() if r.metric_date else None, r.check): r
            for r in health.reconcile(source, target, "transactions", "amount", "transaction_status").collect()}
    assert rows[("2026-03-27", "amount_sum")].difference == 0.5
    assert rows[("2026-03-27", "amount_sum")].status == "mismatch"
    assert rows[("2026-03-28", "row_count")].status == "source_only"
    assert (None, "newest_event_micros") in rows
    assert ("2026-03-27", "status:COMPLETED") not in rows  # case is normalised before counting


def test_a_status_missing_on_one_side_of_a_day_counts_as_none(spark):
    source = table(spark, "txns", [txn(1, 1, "COMPLETED", "2026-03-27 10:00:00"), txn(2, 1, "FAILED", "2026-03-27 10:00:00")])
    target = table(spark, "txns", [txn(1, 1, "COMPLETED", "2026-03-27 10:00:00"), txn(2, 1, "COMPLETED", "2026-03-27 10:00:00")])
    rows = {r.check: r for r in health.reconcile(source, target, "transactions", None, "transaction_status").collect()}
    assert (rows["status:FAILED"].target_value, rows["status:FAILED"].status) == (0, "mismatch")
    assert not health.reconcile(source, target, "transactions", None, "transaction_status", tolerance=1).collect()
