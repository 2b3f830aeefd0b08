"""Hand-built rows for the semantics that are easy to get wrong."""

from decimal import Decimal

from pyspark.sql import functions as F

from pulseframe.functions.expr import pct, round_ratio
from pulseframe.plans import health, kpis, marts, rollups
from rows import event, payment, table, ts, txn

AS_OF = "2026-03-28 23:59:59"


def _regions(spark):
    return table(spark, "regions", [
        {"region_id": 1, "country": "C", "state": "S", "city": "Town", "timezone": "+05:30"}])


def _customers(spark, ids):
    return table(spark, "customers", [
        {"customer_id": i, "full_name": f"n{i}", "email_hash": "h", "customer_segment": "mass",
         "signup_ts": ts("2026-01-01"), "region_id": 1, "kyc_status": "VERIFIED", "is_active": True}
        for i in ids])


def test_rounding_is_exact_half_up(spark):
    row = spark.range(1).select(
        pct(F.lit(23), F.lit(160)).alias("a"),
        pct(F.lit(1), F.lit(8)).alias("b"),          # 12.5 exactly
        pct(F.lit(1), F.lit(0)).alias("c"),
        round_ratio(F.lit(-1500), F.lit(1000), 0).alias("d"),  # -1.5 rounds away from zero
    ).first()
    assert (row.a, row.b, row.c, row.d) == (14.38, 12.5, None, -2.0)


def test_city_pairs_each_payment_with_each_active_event(spark):
    # One customer-day with 3 active events and 2 payments: 6 paired attempts, 2 true attempts.
    ev = table(spark, "user_events", [
        event(1, 7, "login", "2026-03-02 10:00:00"),
        event(2, 7, "payment_initiated", "2026-03-02 10:01:00"),
        event(3, 7, "purchase_completed", "2026-03-02 10:02:00"),
        event(3, 7, "purchase_completed", "2026-03-02 10:02:00"),  # redelivered copy
        event(4, 7, "view_home", "2026-03-02 10:03:00"),
    ])
    pay = table(spark, "payments", [
        payment(1, 7, "SUCCESS", "2026-03-02 10:01:30"),
        payment(2, 7, "failed", "2026-03-02 11:00:00"),
    ])
    geo = kpis.geo_segmentation(ev, _customers(spark, [7]), _regions(spark), pay).first()
    assert (geo.active_users, geo.payment_attempts, geo.successful_payments) == (1, 6, 3)
    assert geo.payment_success_rate_pct == 50.0
    true = marts.payment_reliability(pay, _customers(spark, [7]), _regions(spark)).first()
    assert (true.payment_attempts, true.successful_payments, true.failed_payments) == (2, 1, 1)
    all_ev = kpis.geo_all_events(ev, _customers(spark, [7]), _regions(spark), pay).first()
    assert all_ev.payment_attempts == 8


def test_device_groups_without_device_get_null_payment_columns(spark):
    ev = table(spark, "user_events", [
        event(1, 1, "login", "2026-03-02 10:00:00", device=None, txn=None),
        event(2, 1, "payment_initiated", "2026-03-02 10:01:00", device=None, txn=9),
        event(3, 2, "login", "2026-03-02 10:00:00", device=5),
    ])
    dev = table(spark, "devices", [
        {"device_id": 5, "customer_id": 2, "device_type": "web", "os": "Linux", "first_seen_ts": ts("2026-01-01")}])
    pay = table(spark, "payments", [payment(1, 1, "SUCCESS", "2026-03-02 10:02:00", txn=9)])
    rows = {(r.device_type, r.os): r for r in kpis.device_segmentation(ev, dev, pay).collect()}
    assert rows[(None, None)].payment_attempts is None
    assert rows[("web", "Linux")].login_users == 1
    assert rows[("web", "Linux")].payment_attempts is None


def test_status_case_and_event_type_spelling(spark):
    pay = table(spark, "payments", [
        payment(1, 1, "success", "2026-03-02 10:00:00"),
        payment(2, 1, " SUCCESS ", "2026-03-02 10:00:00"),
        payment(3, 1, "PENDING", "2026-03-02 10:00:00"),
    ])
    r = kpis.payment_success_rate(pay).first()
    assert (r.payment_attempts, r.successful_payments, r.success_rate_pct) == (3, 2, 66.67)
    ev = table(spark, "user_events", [
        event(1, 1, "view_merchant", "2026-03-02 10:00:00", session="a"),
        event(2, 1, "merchant_view", "2026-03-02 10:00:00", session="b"),
        event(3, 1, "LOGIN", "2026-03-02 10:00:00", session="c"),
    ])
    f = kpis.funnel_daily(ev).first()
    assert (f.merchant_view_sessions, f.login_sessions) == (1, 1)


def test_conversion_counts_sides_independently(spark):
    ev = table(spark, "user_events", [
        event(1, 1, "login", "2026-03-02 10:00:00"),
        event(2, 1, "purchase_completed", "2026-03-02 10:00:00"),
        event(3, 2, "purchase_completed", "2026-03-02 11:00:00"),
        event(4, 3, "purchase_completed", "2026-03-03 11:00:00"),
    ])
    rows = {r.metric_date.isoformat(): r for r in kpis.conversion_rate(ev).collect()}
    assert rows["2026-03-02"].conversion_rate_pct == 200.0
    assert rows["2026-03-03"].conversion_rate_pct is None
    assert rows["2026-03-03"].converted_users == 1


def test_active_means_three_types_in_kpis_but_any_event_in_overview(spark):
    ev = table(spark, "user_events", [event(1, 1, "view_merchant", "2026-03-28 10:00:00")])
    empty_pay = table(spark, "payments", [])
    empty_tx = table(spark, "txns", [])
    assert kpis.daily_active_users(ev).count() == 0
    o = kpis.overview_today(ev, empty_pay, empty_tx, AS_OF).first()
    assert o.daily_active_users == 1
    assert o.gross_transaction_value == Decimal("0.00")
    assert o.payment_success_rate_pct is None


def test_refunds_count_in_value_only(spark):
    tx = table(spark, "txns", [
        txn(1, 1, "REFUNDED", "2026-03-02 10:00:00", "5.00"),
        txn(2, 1, "completed", "2026-03-02 10:00:00", "7.50"),
    ])
    r = kpis.reconciliation_daily(tx).first()
    assert (r.transaction_count, r.completed_transactions, r.failed_transactions) == (2, 1, 0)
    assert r.gross_transaction_value == Decimal("12.50")


def test_empty_tables(spark):
    ev, pay, tx = table(spark, "user_events", []), table(spark, "payments", []), table(spark, "txns", [])
    fresh = kpis.freshness(ev, tx, pay, AS_OF).collect()
    assert sorted(r.table_name for r in fresh) == ["payments", "transactions", "user_events"]
    assert all(r.latest_event_ts is None and r.freshness_sec is None for r in fresh)
    o = kpis.overview_today(ev, pay, tx, AS_OF).collect()
    assert len(o) == 1 and o[0].daily_active_users == 0
    assert rollups.latest_funnel(ev).count() == 0
    s = health.lag_summary(tx, AS_OF).first()
    assert (s.recent_transactions, s.avg_lag_sec, s.max_lag_sec) == (0, None, None)


def test_lookback_bounds(spark):
    # A row exactly on the bound: inside the inclusive trend window, outside the strict lag window.
    ev = table(spark, "user_events", [event(1, 1, "login", "2026-03-28 22:59:59")])
    assert kpis.live_activity_trend(ev, AS_OF, 60).count() == 1
    tx = table(spark, "txns", [txn(1, 1, "COMPLETED", "2026-03-28 23:57:59")])
    assert health.lag_summary(tx, AS_OF, 120).first().recent_transactions == 0
    tx2 = table(spark, "txns", [txn(1, 1, "COMPLETED", "2026-03-28 23:58:58.9995")])
    lag = health.row_lag(tx2, AS_OF).first()
    assert lag.lag_sec == 60.001  # 60.0005 s rounds half up


def test_freshness_sla_boundary(spark):
    ev = table(spark, "user_events", [event(1, 1, "login", "2026-03-28 23:54:59")])  # exactly 300 s
    pay = table(spark, "payments", [payment(1, 1, "SUCCESS", "2026-03-28 23:59:58.1")])  # 0.9 s truncates
    tx = table(spark, "txns", [txn(1, 1, "COMPLETED", "2026-03-29 00:00:01")])  # in the future
    rows = {r.table_name: r for r in health.freshness_sla(ev, tx, pay, AS_OF).collect()}
    assert (rows["user_events"].freshness_sec, rows["user_events"].sla_met, rows["user_events"].alert) == (
        300, False, False)
    assert rows["user_events"].freshness_min == 5.0
    assert rows["payments"].freshness_sec == 0
    assert rows["transactions"].freshness_sec == -2


def test_dashboard_rollups_add_user_days(spark):
    ev = table(spark, "user_events", [
        event(1, 1, "login", "2026-03-02 10:00:00"),
        event(2, 1, "login", "2026-03-02 11:00:00"),
        event(3, 1, "login", "2026-03-03 10:00:00"),
    ])
    r = rollups.active_users_by_city(ev, _customers(spark, [1]), _regions(spark)).first()
    assert r.active_users == 2


def test_day_over_day_does_not_bridge_gaps(spark):
    ev = table(spark, "user_events", [
        event(1, 1, "login", "2026-03-02 10:00:00"),
        event(2, 1, "login", "2026-03-03 10:00:00"),
        event(3, 2, "login", "2026-03-03 10:00:00"),
        event(4, 1, "login", "2026-03-05 10:00:00"),
    ])
    daily = marts.kpi_daily_metrics(ev, table(spark, "payments", []), table(spark, "txns", []))
    rows = {r.metric_date.isoformat(): r for r in marts.day_over_day(daily).collect()}
    assert rows["2026-03-03"].dau_change == 1
    assert rows["2026-03-05"].dau_change is None
    assert rows["2026-03-02"].dau_change is None


def test_trailing_rate_is_recomputed_from_parts(spark):
    pay = table(spark, "payments", [
        payment(1, 1, "SUCCESS", "2026-03-01 10:00:00"),
        *[payment(10 + i, 1, "FAILED", "2026-03-02 10:00:00") for i in range(3)],
    ])
    ev, tx = table(spark, "user_events", []), table(spark, "txns", [])
    rows = {(r.metric_date.isoformat(), r.window_days): r
            for r in marts.trailing_metrics(ev, pay, tx).collect()}
    assert rows[("2026-03-02", 7)].payment_success_rate_pct == 25.0  # not mean(100, 0) = 50
    assert rows[("2026-03-02", 7)].transactions == 0
    assert rows[("2026-03-01", 30)].payment_success_rate_pct == 100.0


def test_payment_device_is_earliest_event_with_a_device(spark):
    ev = table(spark, "user_events", [
        event(1, 1, "payment_initiated", "2026-03-02 10:00:00", device=None, txn=5),
        event(3, 1, "payment_success", "2026-03-02 10:00:01", device=8, txn=5),
        event(2, 1, "purchase_completed", "2026-03-02 10:00:01", device=9, txn=5),
    ])
    # Ties on event_ts go to the smaller event_id.
    assert marts.payment_devices(ev).first().device_id == 9


def test_headline_hides_a_stalled_table_that_the_alert_catches(spark):
    ev = table(spark, "user_events", [event(1, 1, "login", "2026-03-28 23:59:50")])
    pay = table(spark, "payments", [payment(1, 1, "SUCCESS", "2026-03-28 20:00:00")])  # stalled
    tx = table(spark, "txns", [txn(1, 1, "COMPLETED", "2026-03-28 23:59:55")])
    head = rollups.headline_metrics(ev, pay, tx, AS_OF).first()
    assert head.freshness_sec == 4
    sla = {r.table_name: r.alert for r in health.freshness_sla(ev, tx, pay, AS_OF).collect()}
    assert sla == {"user_events": False, "transactions": False, "payments": True}


def test_poll_age_grows_with_the_poll_but_replication_delay_does_not(spark):
    tx = table(spark, "txns", [txn(1, 1, "COMPLETED", "2026-03-28 23:59:00")])
    first = health.row_lag(tx, "2026-03-28 23:59:30").first().lag_sec
    later = health.row_lag(tx, "2026-03-28 23:59:40").first().lag_sec
    assert later - first == 10.0
    clocks = spark.createDataFrame(
        [(1, "I", ts("2026-03-28 23:59:00"), ts("2026-03-28 23:59:01"), ts("2026-03-28 23:59:02"))],
        "seq long, op string, commit_ts timestamp_ntz, capture_ts timestamp_ntz, apply_ts timestamp_ntz",
    )
    a = health.cdc_latency(clocks, "2026-03-28 23:59:30").first()
    b = health.cdc_latency(clocks, "2026-03-28 23:59:40").first()
    assert a.avg_target_latency_sec == b.avg_target_latency_sec == 2.0
