"""Checks on what feeds and replicas deliver: late events, ordered funnels, load progress, balance drift, failure cuts."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import clean_status, micros_between, pct, round_ratio, ts_literal
from .kpis import _as_datetime
from .marts import payment_devices

EVENTS_A_BUCKET = 100_000
FUNNEL = ("login", "view_merchant", "payment_initiated", "payment_success", "purchase_completed")


def _share(part, whole) -> F.Column:
    return F.round((F.lit(100) * part / whole).cast("decimal(38,12)"), 2).cast("double")


def late_event_share(user_events: DataFrame) -> DataFrame:
    """Per day: events, those that came after a newer one, their share and the worst delay in seconds.

    Events arrive in order of event_id. The newest time so far is a running
    maximum over all events; buckets of ids carry it from one task to the next.
    """
    events = user_events.select("event_id", "event_ts").dropDuplicates(["event_id"])
    events = events.withColumn("bucket", F.floor(F.col("event_id") / EVENTS_A_BUCKET))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    newest = events.groupBy("bucket").agg(F.max("event_ts").alias("newest"))
    newest = newest.select("bucket", F.max("newest").over(before).alias("earlier"))
    within = Window.partitionBy("bucket").orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest("earlier", F.max("event_ts").over(within))
    delay = F.when(F.col("seen") > F.col("event_ts"), micros_between("event_ts", "seen"))
    rows = events.join(newest, "bucket").withColumn("seen", seen).withColumn("delay", delay)
    return rows.groupBy(F.to_date("event_ts").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count("delay").alias("late_events"),
        _share(F.count("delay"), F.count(F.lit(1))).alias("late_share_pct"),
        F.round((F.max("delay") / F.lit(1_000_000)).cast("decimal(20,6)"), 3).cast("double").alias("worst_delay_sec"),
    )


def repeated_delivery_share(feeds: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Per feed and day: deliveries, distinct rows, how many of them came more than once, and the most often delivered.

    `feeds` maps a feed's name to its rows, their identifier and their time.
    All deliveries of an identifier count on the day of the earliest one.
    """
    rows = [df.select(F.lit(name).alias("feed"), F.col(key).alias("id"), F.to_date(at).alias("day")) for name, (df, key, at) in feeds.items()]
    each = functools.reduce(DataFrame.unionByName, rows).groupBy("feed", "id").agg(F.count(F.lit(1)).alias("times"), F.min("day").alias("feed_date"))
    repeated, distinct = F.count_if(F.col("times") > 1), F.count(F.lit(1))
    return each.groupBy("feed", "feed_date").agg(
        F.sum("times").alias("deliveries"),
        distinct.alias("distinct_rows"),
        repeated.alias("repeated_rows"),
        pct(repeated, distinct).alias("repeated_share_pct"),
        F.max("times").alias("most_deliveries"),
    )


def session_funnel_ordered(user_events: DataFrame) -> DataFrame:
    """Per day of a session's first login: sessions that reach each funnel step after the one before."""
    step = F.array_position(F.array(*(F.lit(s) for s in FUNNEL)), F.lower(F.trim("event_type"))).cast("int")
    steps = user_events.dropDuplicates(["event_id"]).select("session_id", "event_ts", "event_id", step.alias("step"))
    sessions = steps.where("step > 0 and session_id is not null").groupBy("session_id").agg(
        F.min(F.when(F.col("step") == 1, F.col("event_ts"))).alias("login"),
        F.sort_array(F.collect_list(F.struct("event_ts", "event_id", "step"))).alias("steps"),
    )
    reached = F.aggregate("steps", F.lit(0), lambda n, e: F.when(e["step"] == n + 1, n + 1).otherwise(n))
    names = ("login", "merchant_view", "payment_started", "payment_success", "purchase")
    return (
        sessions.where("login is not null")
        .select(F.to_date("login").alias("metric_date"), reached.alias("reached"))
        .groupBy("metric_date")
        .agg(*(F.count_if(F.col("reached") >= n).alias(f"{name}_sessions") for n, name in enumerate(names, 1)))
    )


def full_load_progress(reports: DataFrame, as_of) -> DataFrame:
    """Per replication task: status, tables by load state, rows copied, progress and elapsed load time."""
    reports = reports.dropDuplicates(["report_id"])
    latest = F.struct("reported_ts", "report_id")
    tasks = reports.groupBy("task_id").agg(F.lower(F.trim(F.max_by("task_status", latest))).alias("task_status"))
    last = F.max_by(F.struct("table_state", "rows_loaded", "load_start_ts", "load_end_ts"), latest)
    tables = reports.where("table_name is not null").groupBy("task_id", "table_name").agg(last.alias("r")).select("task_id", "r.*")
    state = F.lower(F.trim("table_state"))
    counts = [F.count_if(state == s).alias(n) for s, n in (
        ("queued", "tables_queued"), ("loading", "tables_loading"), ("loaded", "tables_loaded"), ("error", "tables_errored"))]
    loads = tables.groupBy("task_id").agg(
        *counts,
        F.sum(F.coalesce("rows_loaded", F.lit(0))).alias("rows_loaded"),
        F.count(F.lit(1)).alias("tables"),
        F.min("load_start_ts").alias("first"),
        F.max("load_end_ts").alias("last"),
    )
    done = F.col("tables_loaded") + F.col("tables_errored") == F.col("tables")
    end = F.when(done, F.col("last")).otherwise(ts_literal(_as_datetime(as_of)))
    none = [F.coalesce(c, F.lit(0)).alias(c) for c in ("tables_queued", "tables_loading", "tables_loaded", "tables_errored", "rows_loaded")]
    return tasks.join(loads, "task_id", "left").select(
        "task_id", "task_status", *none,
        _share(F.col("tables_loaded"), F.col("tables")).alias("progress_pct"),
        F.timestamp_diff("SECOND", F.col("first"), end).alias("elapsed_sec"),
    )


def replica_balance_drift(accounts: DataFrame, changes: DataFrame, copy: DataFrame, start_seq: int) -> DataFrame:
    """Per account: snapshot balance, net of the changes since, the target's balance and how far it is off."""
    gone = F.lit(None).cast("decimal(12,2)").alias("balance")
    after = F.struct(F.col("after.account_id").alias("id"), F.lit(True).alias("there"), F.col("after.balance").alias("balance"))
    before = F.struct(F.col("before.account_id").alias("id"), F.lit(False).alias("there"), gone)
    moved = (F.col("op") == "U") & (F.col("before.account_id") != F.col("after.account_id"))
    both = F.array(F.when(F.col("op") != "D", after), F.when((F.col("op") == "D") | (moved & F.col("after").isNotNull()), before))
    logged = changes.where(F.col("seq") > start_seq).select("seq", F.inline(F.array_compact(both))).where("id is not null")
    snapshot = accounts.select(F.lit(-1).cast("bigint").alias("seq"), F.col("account_id").alias("id"), F.lit(True).alias("there"), "balance")
    expected = snapshot.unionByName(logged).groupBy("id").agg(
        F.max_by(F.struct("there", "balance"), "seq").alias("now"),
        F.max(F.when(F.col("seq") == -1, F.col("balance"))).alias("snapshot_balance"),
    )
    there = F.coalesce(F.col("now.there"), F.lit(False))
    balance = F.when(there, F.col("now.balance"))
    target = copy.select(F.col("account_id").alias("id"), F.col("balance").alias("replica_balance"), F.lit(True).alias("copied"))
    rows = expected.join(target, "id", "full").where(there | F.col("copied"))
    return rows.select(
        F.col("id").alias("account_id"),
        "snapshot_balance",
        (balance - F.coalesce("snapshot_balance", F.lit(0).cast("decimal(12,2)"))).cast("decimal(13,2)").alias("applied_net"),
        "replica_balance",
        (F.col("replica_balance") - balance).cast("decimal(13,2)").alias("drift"),
    )


def failure_reasons_by_region(payments: DataFrame, customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Failed attempts per region and reason, with the reason's share of the region's failures."""
    failed = payments.where(clean_status("payment_status") == "FAILED")
    by_customer = failed.groupBy("customer_id", F.coalesce("failure_reason", F.lit("UNKNOWN")).alias("failure_reason")).count()
    counts = (
        by_customer.join(customers.select("customer_id", "region_id"), "customer_id", "left")
        .groupBy("region_id", "failure_reason")
        .agg(F.sum("count").alias("failed_payments"))
    )
    total = F.sum("failed_payments").over(Window.partitionBy("region_id"))
    shares = counts.withColumn("share_pct", _share(F.col("failed_payments"), total))
    return shares.join(regions.select("region_id", "country", "state", "city"), "region_id", "left").select(
        "region_id", "country", "state", "city", "failure_reason", "failed_payments", "share_pct"
    )


def payment_success_by_os(payments: DataFrame, user_events: DataFrame, devices: DataFrame) -> DataFrame:
    """Per day and operating system: attempts, successes, failures and success rate; null where no device is known."""
    status = clean_status("payment_status")
    by_device = (
        payments.join(payment_devices(user_events), "transaction_id", "left")
        .groupBy(F.to_date("event_ts").alias("metric_date"), "device_id")
        .agg(F.count(F.lit(1)).alias("a"), F.count_if(status == "SUCCESS").alias("s"), F.count_if(status == "FAILED").alias("f"))
    )
    return by_device.join(devices.select("device_id", "os"), "device_id", "left").groupBy("metric_date", "os").agg(
        F.sum("a").alias("payment_attempts"),
        F.sum("s").alias("successful_payments"),
        F.sum("f").alias("failed_payments"),
        _share(F.sum("s"), F.sum("a")).alias("success_rate_pct"),
    )


def explain_success_change(payments: DataFrame, customers: DataFrame, regions: DataFrame, txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """What every payment method, city and merchant category added to a day's change in payment success.

    A segment contributes its share of attempts times how far its own success
    lies from the previous day's overall rate, less the same for the previous
    day. The parts of a dimension add up to the change of the overall rate.
    """
    ok = clean_status("payment_status") == "SUCCESS"
    counts = [F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("ok")]
    paid = payments.withColumn("day", F.to_date("event_ts"))
    add = [F.sum("n").alias("n"), F.sum("ok").alias("ok")]

    def segments(rows: DataFrame, dimension: str, column: str) -> DataFrame:
        return rows.groupBy("day", F.lit(dimension).alias("dimension"), F.col(column).alias("segment")).agg(*add)

    # Payments are reduced to a row per day and key before each join, so a customer or merchant with many is no heavier.
    by_customer = paid.groupBy("day", "customer_id").agg(*counts)
    cities = by_customer.join(customers.select("customer_id", "region_id"), "customer_id", "left").join(regions.select("region_id", "city"), "region_id", "left")
    by_txn = paid.groupBy("day", "transaction_id").agg(*counts).join(txns.select("transaction_id", "merchant_id"), "transaction_id", "left")
    categories = by_txn.groupBy("day", "merchant_id").agg(*add).join(merchants.select("merchant_id", "merchant_category"), "merchant_id", "left")
    parts = segments(paid.groupBy("day", "payment_method").agg(*counts), "payment_method", "payment_method")
    parts = parts.unionByName(segments(cities, "city", "city")).unionByName(segments(categories, "merchant_category", "merchant_category"))

    def beside_previous(rows: DataFrame, *keys: str) -> DataFrame:
        """n and ok of each day, and n_before and ok_before of the day before it."""
        none = F.lit(0).cast("bigint")
        now = rows.select(F.col("day").alias("metric_date"), *keys, "n", "ok", none.alias("n_before"), none.alias("ok_before"))
        then = rows.select(F.date_add("day", 1).alias("metric_date"), *keys, none.alias("n"), none.alias("ok"), F.col("n").alias("n_before"), F.col("ok").alias("ok_before"))
        both = now.unionByName(then).groupBy("metric_date", *keys)
        return both.agg(*(F.sum(c).alias(c) for c in ("n", "ok", "n_before", "ok_before")))

    totals = beside_previous(paid.groupBy("day").agg(*counts)).where("n > 0 and n_before > 0")
    totals = totals.toDF("metric_date", "all_n", "all_ok", "all_n_before", "all_ok_before")
    rows = beside_previous(parts, "dimension", "segment").join(totals, "metric_date")
    n, before, ok_before, *own = (F.col(c).cast("decimal(38,0)") for c in ("all_n", "all_n_before", "all_ok_before", "n", "ok", "n_before", "ok_before"))
    # Over the common denominator n * before²; exact, so rounding is too.
    parts_now = own[1] * before * before - own[0] * ok_before * before
    parts_before = own[3] * before * n - own[2] * ok_before * n
    return rows.select(
        "metric_date",
        "dimension",
        "segment",
        F.col("n").alias("attempts"),
        F.col("n_before").alias("previous_attempts"),
        round_ratio((parts_now - parts_before) * 100, n * before * before, 6).alias("contribution_pp"),
    )


# Every reference between the tables: column, table that holds it, table whose key it must be.
REFERENCES = (
    ("region_id", "customers", "regions"), ("region_id", "merchants", "regions"),
    ("customer_id", "devices", "customers"), ("customer_id", "accounts", "customers"), ("customer_id", "txns", "customers"),
    ("customer_id", "payments", "customers"), ("customer_id", "user_events", "customers"),
    ("merchant_id", "txns", "merchants"), ("merchant_id", "user_events", "merchants"), ("device_id", "user_events", "devices"),
    ("transaction_id", "payments", "txns"), ("transaction_id", "user_events", "txns"),
)


def dangling_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value of a reference with its rows: table_name, column_name, key, rows, found.

    `tables` are those named in REFERENCES, each with its key as first column.
    Every table is read once for all its references and reduced to a row per
    value before values meet keys; null values are left out.
    """
    values, keys = [], []
    for table in dict.fromkeys(t for _, t, _ in REFERENCES):
        held = [(column, target) for column, t, target in REFERENCES if t == table]
        structs = [F.struct(F.lit(c).alias("column_name"), F.lit(target).alias("target"), F.col(c).alias("key")) for c, target in held]
        rows = tables[table].select(F.inline(F.array(*structs))).where("key is not null")
        values.append(rows.groupBy("column_name", "target", "key").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(table)))
    for table in dict.fromkeys(t for _, _, t in REFERENCES):
        keys.append(tables[table].select(F.lit(table).alias("target"), F.col(tables[table].columns[0]).alias("key"), F.lit(True).alias("known")).distinct())
    rows, known = (functools.reduce(DataFrame.unionByName, parts) for parts in (values, keys))
    found = F.coalesce("known", F.lit(False)).alias("found")
    return rows.join(known, ["target", "key"], "left").select("table_name", "column_name", "key", "rows", found)


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference: rows checked, rows and keys that point to nothing, and the smallest such key."""
    names = tables["regions"].sparkSession.createDataFrame([(t, c) for c, t, _ in REFERENCES], "table_name string, column_name string")
    lost = ~F.col("found")
    checked = dangling_keys(tables).groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("checked_rows"), F.sum(F.when(lost, F.col("rows"))).alias("orphan_rows"), F.count_if(lost).alias("orphan_keys"), F.min(F.when(lost, F.col("key"))).alias("sample_key"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("checked_rows", "orphan_rows", "orphan_keys")]
    return names.join(checked, ["table_name", "column_name"], "left").select("table_name", "column_name", *counts, "sample_key")
