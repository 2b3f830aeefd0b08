"""Answers from stored summaries stay within their stated error of the exact ones."""

from datetime import timedelta

import math

from pulseframe import jobs
from pulseframe.sources.tables import Tables


def test_latency_quantiles_of_every_window_are_within_one_percent_of_ranks(spark, sf001):
    t, latencies = Tables(spark, sf001), {}
    for name in ("accounts", "orders"):
        log = t.get(f"{name[:-1]}_changes").where("apply_ts is not null").dropDuplicates(["seq"])
        for r in log.select("commit_ts", "apply_ts").collect():
            latencies.setdefault((name, r.apply_ts.date()), []).append((r.apply_ts - r.commit_ts).total_seconds())
    rows = jobs.replication_latency_ranges(spark, sf001).collect()
    assert {(r.table_name, r.apply_date, r.window_days) for r in rows} == {(*k, w) for k in latencies for w in (1, 7, 30)}
    for r in rows:
        days = [r.apply_date - timedelta(days=n) for n in range(r.window_days)]
        exact = sorted(x for day in days for x in latencies.get((r.table_name, day), []))
        n = len(exact)
        assert r.changes == n and r.p50_sec <= r.p95_sec <= r.p99_sec
        for q, got in ((0.5, r.p50_sec), (0.95, r.p95_sec), (0.99, r.p99_sec)):
            rank, off = math.ceil(q * n), math.ceil(0.01 * n)
            assert exact[max(rank - off, 1) - 1] - 1e-9 <= got <= exact[min(rank + off, n) - 1] + 1e-9


def test_shared_customers_are_within_five_percent_of_both_sets(spark, sf001):
    t, used = Tables(spark, sf001), {}
    kinds = {r.device_id: r.device_type for r in t.devices.collect()}
    categories = {r.merchant_id: r.merchant_category for r in t.merchants.collect()}
    for r in t.user_events.select("customer_id", "device_id", "merchant_id", "event_ts").collect():
        for dimension, segment in (("device_type", kinds.get(r.device_id)), ("merchant_category", categories.get(r.merchant_id))):
            if segment:
                used.setdefault((dimension, segment, r.event_ts.date()), set()).add(r.customer_id)
    dates = {r[0] for r in t.user_events.selectExpr("to_date(event_ts)").distinct().collect()}
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.shared_customers(spark, sf001).collect()}
    expected = {}
    for date in dates:
        for window in (7, 30):
            sets = {}
            for (dimension, segment, day), people in used.items():
                if 0 <= (date - day).days < window:
                    sets.setdefault((dimension, segment), set()).update(people)
            for (dimension, a), first in sets.items():
                for (other, b), second in sets.items():
                    if dimension == other and a < b:
                        expected[date, window, dimension, a, b] = (first, second)
    assert set(rows) == set(expected)
    for key, (first, second) in expected.items():
        exact = (len(first & second), len(first - second), len(second - first))
        assert all(abs(x - y) <= 0.05 * len(first | second) for x, y in zip(rows[key], exact))
