"""Seed generation at its original size gives the figures the seed rules imply."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pulseframe.plans import generate, kpis

# Noon, so that the seed's 83 minutes of transactions fall on one calendar day.
AS_OF = "2026-03-10 12:00:00"


@pytest.fixture(scope="module")
def seed(spark):
    t = generate.generate_tables(spark, AS_OF)
    return {
        **t,
        "payments": generate.derive_payments(t["txns"]),
        "user_events": generate.expand_funnel_events(t["txns"]),
    }


def _events(spark, seed):
    # Event ids are left to the writer: number the generated events here.
    ev = seed["user_events"]
    return ev.select(F.monotonically_increasing_id().alias("event_id"), *ev.columns)


def _payments(spark, seed):
    pay = seed["payments"]
    return pay.select(F.col("transaction_id").alias("payment_id"), *pay.columns)


def test_table_sizes(seed):
    assert seed["customers"].count() == 1000
    assert seed["merchants"].count() == 200
    assert seed["devices"].count() == 1200
    assert seed["txns"].count() == 5000
    assert seed["user_events"].count() == 24750


def test_golden_kpis(spark, seed):
    ev, pay = _events(spark, seed), _payments(spark, seed)
    assert [tuple(r)[1:] for r in kpis.daily_active_users(ev).collect()] == [(1000,)]
    c = kpis.conversion_rate(ev).first()
    assert (c.login_users, c.converted_users, c.conversion_rate_pct) == (1000, 950, 95.0)
    p = kpis.payment_success_rate(pay).first()
    assert (p.payment_attempts, p.successful_payments, p.success_rate_pct) == (5000, 4750, 95.0)
    f = [tuple(r)[1:] for r in kpis.failed_payments_by_reason(pay).collect()]
    assert f == [("INSUFFICIENT_FUNDS", "upi", 250, 502.0)]
    fun = kpis.funnel_daily(ev).first()
    assert tuple(fun)[1:] == (5000, 5000, 5000, 4750, 4750)
    r = kpis.reconciliation_daily(seed["txns"]).first()
    assert (r.transaction_count, r.completed_transactions, r.failed_transactions) == (5000, 4470, 250)


def test_golden_segmentation(spark, seed):
    ev, pay = _events(spark, seed), _payments(spark, seed)
    geo = kpis.geo_segmentation(ev, seed["customers"], seed["regions"], pay).collect()
    assert sum(r.payment_attempts for r in geo) == 73750
    by_city = {r.city: r for r in geo}
    assert (by_city["Mumbai"].active_users, by_city["Mumbai"].payment_attempts,
            by_city["Mumbai"].successful_payments, by_city["Mumbai"].payment_success_rate_pct) == (
        125, 8750, 7500, 85.71)
    assert by_city["Delhi"].payment_success_rate_pct == 100.0
    assert sum(r.payment_attempts for r in kpis.geo_all_events(ev, seed["customers"], seed["regions"], pay).collect()) == 123750
    dev = kpis.device_segmentation(ev, seed["devices"], pay).collect()
    assert len(dev) == 12
    assert sum(r.payment_attempts for r in dev) == 14750
    assert sum(r.successful_payments for r in dev) == 14250


def test_generated_rules(seed):
    t = seed["txns"].orderBy("transaction_id").collect()
    assert (t[19].transaction_status, t[16].transaction_status, t[0].transaction_status) == (
        "FAILED", "REFUNDED", "COMPLETED")
    assert t[0].channel == "web" and t[2].channel == "mobile_app"
    assert Decimal("50") <= t[0].amount <= Decimal("25050")
    p = seed["payments"].where("transaction_id = 20").first()
    assert (p.payment_method, p.payment_status, p.failure_reason, p.processor_latency_ms) == (
        "upi", "FAILED", "INSUFFICIENT_FUNDS", 100)
    e = seed["user_events"].where("transaction_id = 20 OR (transaction_id IS NULL AND customer_id = 21)")
    assert e.count() >= 2
