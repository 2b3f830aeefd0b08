"""Feed and replica checks on small tables with answers worked out by hand."""

from decimal import Decimal

from pulseframe.plans import audit
from rows import event, payment, table, ts


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_late_events_are_measured_against_all_earlier_ones(spark):
    far = audit.EVENTS_A_BUCKET
    events = [
        event(1, 1, "login", "2026-03-02 10:00:00"), event(2, 1, "login", "2026-03-02 09:59:58.500"),
        event(2, 1, "login", "2026-03-02 09:59:58.500"), event(far + 1, 1, "login", "2026-03-02 10:00:00"),
        event(2 * far, 1, "login", "2026-03-01 10:00:00"),
    ]
    got = rows_of(audit.late_event_share(table(spark, "user_events", events)), "metric_date")
    assert [r[1:] for r in got] == [(1, 1, 100.0, 86400.0), (3, 1, 33.33, 1.5)]


def test_funnel_steps_count_only_in_order(spark):
    steps = [("a", "login", 10), ("a", "payment_initiated", 11), ("a", "view_merchant", 12), ("a", "payment_success", 13),
             ("b", " LOGIN ", 10), ("b", "view_merchant", 11), ("b", "payment_initiated", 12), ("c", "view_merchant", 9)]
    events = [event(i, 1, kind, f"2026-03-02 {hour:02d}:00:00", session=s) for i, (s, kind, hour) in enumerate(steps)]
    assert [r[1:] for r in rows_of(audit.session_funnel_ordered(table(spark, "user_events", events)), "metric_date")] == [(2, 2, 1, 0, 0)]


def test_load_progress_takes_the_latest_report_of_each_table(spark):
    schema = ("report_id long, task_id long, reported_ts timestamp_ntz, task_status string, table_name string, "
              "table_state string, rows_total long, rows_loaded long, load_start_ts timestamp_ntz, load_end_ts timestamp_ntz")
    at = ts("2026-03-28 23:00:00")
    reports = [(1, 1, at, "running", "t", "loading", 9, 4, at, None), (2, 1, at, " Running", "t", "loaded", 9, 9, at, ts("2026-03-28 23:00:30")),
               (3, 1, at, "running", "u", "queued", None, None, None, None), (4, 2, at, "starting", None, None, None, None, None, None)]
    got = rows_of(audit.full_load_progress(spark.createDataFrame(reports, schema), "2026-03-28 23:59:59"), "task_id")
    assert got == [(1, "running", 1, 0, 1, 0, 9, 50.0, 3599), (2, "starting", 0, 0, 0, 0, 0, None, None)]


def test_balance_drift_finds_lost_and_left_over_accounts(spark):
    def account(i, balance):
        return {"account_id": i, "customer_id": i, "balance": Decimal(balance)}

    def change(seq, op, before, after):
        return {"seq": seq, "op": op, "before": before, "after": after}

    changes = table(spark, "account_changes", [change(5, "U", account(1, "9"), account(1, "1")), change(11, "U", account(1, "9"), account(1, "7")),
                                               change(12, "D", account(2, "5"), None), change(13, "I", None, account(4, "2"))])
    accounts = table(spark, "accounts", [account(1, "9"), account(2, "5")])
    copy = table(spark, "accounts", [account(1, "6"), account(2, "5")])
    got = rows_of(audit.replica_balance_drift(accounts, changes, copy, 10), "account_id")
    d = Decimal
    assert got == [(1, d(9), d(-2), d(6), d(-1)), (2, d(5), None, d(5), None), (4, None, d(2), None, None)]


def test_failures_by_region_and_success_by_os_leave_no_payment_out(spark):
    at = "2026-03-02 10:00:00"
    payments = table(spark, "payments", [payment(1, 1, "failed", at, txn=1, reason="A"), payment(2, 1, "FAILED", at, txn=2),
                                         payment(3, 9, "FAILED", at, txn=3, reason="A"), payment(4, 1, "SUCCESS", at, txn=1)])
    customers = table(spark, "customers", [{"customer_id": 1, "region_id": 5}])
    regions = table(spark, "regions", [{"region_id": 5, "country": "X", "state": "Y", "city": "Z"}])
    got = rows_of(audit.failure_reasons_by_region(payments, customers, regions), "region_id", "failure_reason")
    assert got == [(None, None, None, None, "A", 1, 100.0), (5, "X", "Y", "Z", "A", 1, 50.0), (5, "X", "Y", "Z", "UNKNOWN", 1, 50.0)]
    events = table(spark, "user_events", [event(1, 1, "payment_initiated", at, txn=1, device=3)])
    devices = table(spark, "devices", [{"device_id": 3, "os": "iOS"}])
    got = rows_of(audit.payment_success_by_os(payments, events, devices), "os")
    assert [r[1:] for r in got] == [(None, 2, 0, 2, 0.0), ("iOS", 2, 1, 1, 50.0)]
