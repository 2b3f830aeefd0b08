"""Quarantine, schema drift, approximate KPIs, file sinks and JDBC round trips."""

import os

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe import jobs
from pulseframe.plans import kpis, marts
from pulseframe.sources import files
from pulseframe.sources.specs import SPECS
from pulseframe.sources.tables import Tables
from rows import event, table


def test_approximate_daily_users_within_five_percent(spark, sf001):
    ev = Tables(spark, sf001).user_events
    exact = {r.metric_date: r.daily_active_users for r in kpis.daily_active_users(ev).collect()}
    approx = {r.metric_date: r.approx_daily_active_users for r in marts.approx_daily_active_users(ev).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_latency_quantiles_within_rank_error(spark, sf001):
    pay = Tables(spark, sf001).payments
    got = {(r.metric_date, r.payment_method): r for r in marts.processor_latency_quantiles(pay).collect()}
    groups = {}
    for r in pay.where("processor_latency_ms IS NOT NULL").select(
        F.to_date("event_ts").alias("d"), "payment_method", "processor_latency_ms"
    ).collect():
        groups.setdefault((r.d, r.payment_method), []).append(r.processor_latency_ms)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.attempts == n and row.p50_ms <= row.p95_ms <= row.p99_ms
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            exact_rank = next(i for i in range(1, n + 1) if i >= q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= max(1, 0.01 * n)


def test_csv_export_round_trip(spark, sf001, scratch):
    result = kpis.payment_success_rate(Tables(spark, sf001).payments)
    path = os.path.join(scratch, "export")
    files.export_csv(result, path)
    files.export_csv(result, path)  # a second export replaces the first
    back = files.read_csv(spark, path, result.schema)
    assert sorted(back.collect()) == sorted(result.collect())
    header = open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))).readline()
    assert header.strip() == ",".join(result.columns)


def test_raw_layer_appends_and_keeps_rows(spark, sf001, scratch):
    log = Tables(spark, sf001).account_changes
    counts = files.land_raw(log, scratch, "accounts")
    assert sum(r.rows_written for r in counts.collect()) == log.count()
    files.land_raw(log, scratch, "accounts")
    back = spark.read.parquet(os.path.join(scratch, "accounts")).drop("commit_date")
    assert back.count() == 2 * log.count()
    assert back.exceptAll(log.unionByName(log)).count() == 0


def test_published_versions_are_whole(spark, scratch):
    d = os.path.join(scratch, "kpi")
    files.publish_version(spark.range(3), d, "000000000001")
    files.publish_version(spark.range(5), d, "000000000002")
    assert files.read_published(spark, d).count() == 5
    assert files.latest_version(spark, d, before="000000000002") == "000000000001"
    assert files.latest_version(spark, os.path.join(scratch, "none")) is None


def test_full_load_rejects_a_table_with_a_wrong_type(spark, sf001, scratch):
    # A copy of the tables with one column stored in another type.
    for name in SPECS:
        if name != "merchants":
            os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    Tables(spark, sf001).merchants.withColumn("region_id", F.col("region_id").cast("string")).write.parquet(
        os.path.join(scratch, "merchants.parquet"))
    got = {r.table_name: (r.status, r.rows_loaded) for r in jobs.load_replica_snapshot(spark, scratch).collect()}
    assert got["merchants"] == ("failed", 0)
    assert got["txns"][0] == "loaded"
    drift = {(r.table_name, r.column_name, r.change) for r in jobs.schema_drift(spark, scratch).collect()}
    assert drift == {("merchants", "region_id", "retyped")}


def test_one_deviating_file_among_many_fails_its_table(spark, sf001, scratch):
    for name in SPECS:
        if name != "merchants":
            os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    path = os.path.join(scratch, "merchants.parquet")
    merchants = Tables(spark, sf001).merchants
    for rows in (merchants, merchants.drop("risk_tier"), merchants.withColumn("region_id", F.lit("x")), merchants):
        rows.coalesce(1).write.mode("append").parquet(path)
    got = {r.table_name: (r.status, r.rows_loaded) for r in jobs.load_replica_snapshot(spark, scratch).collect()}
    assert got["merchants"] == ("failed", 0) and got["devices"][0] == "loaded"
    drift = {(r.table_name, r.column_name): r.change for r in jobs.schema_drift(spark, scratch).collect()}
    assert drift == {("merchants", "risk_tier"): "removed", ("merchants", "region_id"): "retyped", ("merchants", "created_ts"): "moved"}


def test_orders_debit_by_the_given_log_on_every_run(spark, sf001, scratch):
    for name in ("accounts", "order_changes"):
        Tables(spark, sf001).get(name).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    first = jobs.post_orders(spark, scratch).agg(F.sum("debited_orders")).first()[0]
    Tables(spark, sf001).order_changes.limit(0).write.mode("overwrite").parquet(os.path.join(scratch, "order_changes.parquet"))
    assert first > 0 and jobs.post_orders(spark, scratch).agg(F.sum("debited_orders")).first()[0] == 0


def test_full_load_modes_and_include_pattern(spark, scratch):
    from pulseframe.plans import replication

    sources = {"txns": spark.range(3).selectExpr("id AS k", "CAST(id AS INT) AS v"),
               "txn_log": spark.range(2).selectExpr("id AS k"), "users": spark.range(1).selectExpr("id AS k")}
    assert replication.matching_tables(list(sources), "txn%") == ["txns", "txn_log"]
    assert replication.matching_tables(list(sources), "txn_") == ["txns"]  # _ is one character
    replication.full_load(sources, scratch, include="txns", prep_mode="drop")
    replication.full_load(sources, scratch, include="txns", prep_mode="none")
    assert spark.read.parquet(os.path.join(scratch, "txns")).count() == 6
    spark.range(1).selectExpr("id AS k", "CAST(id AS STRING) AS v").write.mode("overwrite").parquet(
        os.path.join(scratch, "users"))
    replication.full_load({"users": sources["txns"]}, scratch, include="users", prep_mode="truncate")
    back = spark.read.parquet(os.path.join(scratch, "users"))
    assert back.count() == 3 and dict(back.dtypes)["v"] == "string"


def test_customer_funnel_counts_customers(spark):
    from rows import event

    ev = table(spark, "user_events", [
        event(1, 1, "login", "2026-03-02 10:00:00", session="a"),
        event(2, 1, "login", "2026-03-02 11:00:00", session="b"),
        event(3, 1, "view_merchant", "2026-03-02 11:00:00", session="b"),
    ])
    by_session = {r.step_no: r for r in marts.funnel_dropoff(ev).collect()}
    by_customer = {r.step_no: r for r in marts.funnel_dropoff(ev, unit="customer").collect()}
    assert (by_session[1].sessions, by_session[2].lost_sessions, by_session[2].drop_pct) == (2, 1, 50.0)
    assert (by_customer[1].sessions, by_customer[2].lost_sessions) == (1, 0)


def test_sketches_union_over_a_range(spark, sf001):
    ev = Tables(spark, sf001).user_events
    sketches = marts.daily_user_sketches(ev)
    got = marts.approx_active_users_between(sketches, "2026-03-01", "2026-03-14").first()[0]
    exact = ev.where(F.lower("event_type").isin("login", "payment_initiated", "purchase_completed")).where(
        (F.col("event_ts") >= F.lit("2026-03-01").cast("timestamp_ntz"))
        & (F.col("event_ts") < F.lit("2026-03-15").cast("timestamp_ntz"))
    ).select("customer_id").distinct().count()
    assert abs(got - exact) <= 0.05 * exact


def test_generic_segment_operators_match_the_fixed_ones(spark, sf001):
    t = Tables(spark, sf001)
    fact = marts.build_fact_user_events(t.user_events, t.devices, t.customers)
    by_os = {(r.metric_date, r.device_type, r.os): r.active_users
             for r in marts.active_users_by(fact, ["device_type", "os"]).collect()}
    daily = {r.metric_date: r.daily_active_users for r in kpis.daily_active_users(t.user_events).collect()}
    assert {d for d, _, _ in by_os} == set(daily)
    conv = {(r.metric_date, r.device_type, r.os): (r.login_units, r.converted_units)
            for r in marts.conversion_by(fact, ["device_type", "os"]).collect()}
    dev = {(r.metric_date, r.device_type, r.os): (r.login_users, r.converted_users)
           for r in kpis.device_segmentation(t.user_events, t.devices, t.payments).collect()}
    assert conv == dev
    sess = {r.metric_date: (r.login_units, r.converted_units) for r in marts.conversion_by(fact, [], "session").collect()}
    fun = {r.metric_date: (r.login_sessions, r.purchase_sessions) for r in kpis.funnel_daily(t.user_events).collect()}
    assert sess == fun


def test_aggregate_dataset_defaults(spark, sf001):
    from pulseframe.plans import rollups

    rate = kpis.payment_success_rate(Tables(spark, sf001).payments).withColumn(
        "event_ts", F.col("metric_date").cast("timestamp_ntz"))
    out = rollups.aggregate_dataset(rate, [], ["payment_attempts", "success_rate_pct"], grain=None)
    assert out.columns == ["sum_payment_attempts", "avg_success_rate_pct"]
    row = out.first()
    assert row.sum_payment_attempts == Tables(spark, sf001).payments.count()


@pytest.mark.parametrize("kinds, accepted, rejected", [
    (["login", "login"], 2, {}),
    (["nonsense", "nonsense"], 0, {"unknown_event_type": 2}),
    ([], 0, {}),
])
def test_ingest_takes_a_feed_of_any_quality(spark, scratch, kinds, accepted, rejected):
    rows = [event(i, 1, kind, "2026-03-02 10:00:00") for i, kind in enumerate(kinds)]
    table(spark, "user_events", rows).write.parquet(os.path.join(scratch, "user_events.parquet"))
    assert jobs.ingest_user_events(spark, scratch).count() == accepted
    assert {r.reason: r.rejected_events for r in jobs.quarantine_records(spark, scratch).collect()} == rejected


def test_rows_without_a_key_are_rejected_one_by_one(spark, scratch):
    rows = [event(None, 1, "login", "2026-03-02 10:00:00"), event(None, 2, "login", "2026-03-02 11:00:00")]
    table(spark, "user_events", rows).write.parquet(os.path.join(scratch, "user_events.parquet"))
    assert [tuple(r) for r in jobs.quarantine_records(spark, scratch).collect()] == [("missing_key", 2, None)]


def test_each_written_table_stays_readable_after_the_next(spark, scratch):
    days = spark.sql("select id, date_add(date'2026-03-01', int(id % 3)) as day from range(30)")
    first = files.write_table(days, scratch + "/t", ["day"])
    second = files.write_table(days.where("id < 0"), scratch + "/t", ["day"])
    assert (first.count(), second.count()) == (30, 0)
    assert first.columns == second.columns == ["id", "day"]
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, days.collect()))
