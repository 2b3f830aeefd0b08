"""The daily KPI queries over the replicated facts.

Each function maps fact DataFrames to a KPI DataFrame. Shared rules:

* a KPI day is the calendar date of `event_ts`; region time zones are ignored;
* event types compare lower-cased, payment and transaction statuses trimmed
  and upper-cased;
* a repeated `event_id` counts once. Distinct counts of customers or sessions
  are immune to repeated rows, so only the queries that count events
  themselves deduplicate;
* rates are `100 * a / b` rounded half up to two places, NULL when b is 0.

Plans reduce facts to the grain of the next join (customer-day, transaction,
device) with partial aggregation before any shuffle, and join dimensions
only afterwards, so a hot customer or device never meets a row-level join.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import (
    ACTIVE_EVENT_TYPES,
    count_if,
    day,
    event_kind,
    clean_status,
    minute,
    pct,
    round_ratio,
    ts_literal,
    whole_seconds_between,
)
from ..operators.joins import join_dimension


def _as_datetime(as_of: str | datetime) -> datetime:
    if isinstance(as_of, datetime):
        return as_of
    return datetime.fromisoformat(str(as_of))


def _day_range(ts: str, d: datetime):
    start = datetime(d.year, d.month, d.day)
    return (F.col(ts) >= ts_literal(start)) & (F.col(ts) < ts_literal(start + timedelta(days=1)))


def daily_active_users(user_events: DataFrame) -> DataFrame:
    """Distinct customers per day among login, payment_initiated and purchase_completed events."""
    return (
        user_events.where(event_kind().isin(*ACTIVE_EVENT_TYPES))
        .groupBy(day("event_ts").alias("metric_date"))
        .agg(F.count_distinct("customer_id").alias("daily_active_users"))
    )


def customer_day_flags(user_events: DataFrame, *types: str) -> DataFrame:
    """One row per (metric_date, customer_id) with a boolean per event type seen that day."""
    kind = event_kind()
    return user_events.groupBy(day("event_ts").alias("metric_date"), "customer_id").agg(
        *[F.max(kind == t).alias(f"has_{t}") for t in types]
    )


def conversion_rate(user_events: DataFrame) -> DataFrame:
    """Per day: customers who logged in, customers who purchased, and their ratio.

    The two sides are counted independently, so the rate may pass 100.
    """
    flags = customer_day_flags(user_events, "login", "purchase_completed")
    return (
        flags.groupBy("metric_date")
        .agg(
            count_if(F.col("has_login")).alias("login_users"),
            count_if(F.col("has_purchase_completed")).alias("converted_users"),
        )
        .withColumn("conversion_rate_pct", pct("converted_users", "login_users"))
    )


def payment_success_rate(payments: DataFrame) -> DataFrame:
    """Per day: payment attempts (every row), successful attempts and the success rate."""
    return (
        payments.groupBy(day("event_ts").alias("metric_date"))
        .agg(
            F.count(F.lit(1)).alias("payment_attempts"),
            count_if(clean_status("payment_status") == "SUCCESS").alias("successful_payments"),
        )
        .withColumn("success_rate_pct", pct("successful_payments", "payment_attempts"))
    )


def failed_payments_by_reason(payments: DataFrame) -> DataFrame:
    """Failed attempts per day, reason (NULL as UNKNOWN) and method, with mean latency."""
    return (
        payments.where(clean_status("payment_status") == "FAILED")
        .groupBy(
            day("event_ts").alias("metric_date"),
            F.coalesce("failure_reason", F.lit("UNKNOWN")).alias("failure_reason"),
            "payment_method",
        )
        .agg(
            F.count(F.lit(1)).alias("failed_payments"),
            F.sum("processor_latency_ms").alias("_lat_sum"),
            F.count("processor_latency_ms").alias("_lat_n"),
        )
        .select(
            "metric_date",
            "failure_reason",
            "payment_method",
            "failed_payments",
            round_ratio("_lat_sum", "_lat_n", 0).alias("avg_processor_latency_ms"),
        )
        .orderBy("metric_date", F.desc("failed_payments"), "failure_reason", "payment_method")
    )


FUNNEL_COLUMNS = (
    ("login", "login_sessions"),
    ("view_merchant", "merchant_view_sessions"),
    ("payment_initiated", "payment_started_sessions"),
    ("payment_success", "payment_success_sessions"),
    ("purchase_completed", "purchase_sessions"),
)


def session_day_flags(user_events: DataFrame, types) -> DataFrame:
    """One row per (metric_date, session_id) with a boolean per funnel event type."""
    kind = event_kind()
    return user_events.groupBy(day("event_ts").alias("metric_date"), "session_id").agg(
        *[F.max(kind == t).alias(f"has_{t}") for t in types]
    )


def funnel_daily(user_events: DataFrame) -> DataFrame:
    """Per day, distinct sessions with each of the five funnel event types, counted independently."""
    flags = session_day_flags(user_events, [t for t, _ in FUNNEL_COLUMNS])
    return flags.groupBy("metric_date").agg(
        *[count_if(F.col(f"has_{t}")).alias(name) for t, name in FUNNEL_COLUMNS]
    )


def _events_per_customer_day(user_events: DataFrame, active_only: bool) -> DataFrame:
    ev = user_events
    if active_only:
        ev = ev.where(event_kind().isin(*ACTIVE_EVENT_TYPES))
    return ev.groupBy("customer_id", day("event_ts").alias("metric_date")).agg(
        F.count_distinct("event_id").alias("n_events")
    )


def _payments_per_customer_day(payments: DataFrame) -> DataFrame:
    return payments.groupBy("customer_id", day("event_ts").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("n_payments"),
        count_if(clean_status("payment_status") == "SUCCESS").alias("n_success"),
    )


def geo_segmentation(
    user_events: DataFrame,
    customers: DataFrame,
    regions: DataFrame,
    payments: DataFrame,
    active_only: bool = True,
) -> DataFrame:
    """Per day and city: active users, and payments paired with each same-day event.

    Keeps the dashboard's pairing rule: every qualifying event of a customer
    is paired with every payment of that customer on the same day, so one
    customer-day with e events and p payments gives e * p attempts. The
    product is computed from per-customer-day counts, never by joining rows.
    """
    ev = _events_per_customer_day(user_events, active_only)
    pay = _payments_per_customer_day(payments)
    geo = customers.select("customer_id", "region_id").join(
        regions.select("region_id", "country", "state", "city"), "region_id"
    )
    return (
        ev.join(pay, ["customer_id", "metric_date"], "left")
        .join(geo, "customer_id")
        .groupBy("metric_date", "country", "state", "city")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.sum(F.col("n_events") * F.coalesce("n_payments", F.lit(0))).alias("payment_attempts"),
            F.sum(F.col("n_events") * F.coalesce("n_success", F.lit(0))).alias("successful_payments"),
        )
        .withColumn("payment_success_rate_pct", pct("successful_payments", "payment_attempts"))
        .orderBy("metric_date", F.desc("active_users"), "country", "state", "city")
    )


def geo_all_events(user_events, customers, regions, payments) -> DataFrame:
    """City segmentation in which every event type counts (the BI dataset's variant)."""
    return geo_segmentation(user_events, customers, regions, payments, active_only=False)


def with_device_attributes(df: DataFrame, devices: DataFrame, how: str = "left") -> DataFrame:
    """Attach device_type and os by device_id.

    With `how="left"`, rows with a NULL device come back with NULL attributes.
    They are spread over several tasks: by their key, all would go to one.
    """
    dev = devices.select("device_id", "device_type", "os")
    if how == "inner":
        return df.where(F.col("device_id").isNotNull()).join(dev, "device_id")
    return join_dimension(df, dev, "device_id", how, hot=[])


def _device_conversion_groups(user_events: DataFrame, devices: DataFrame, how: str) -> DataFrame:
    kind = event_kind()
    per_device = user_events.groupBy(
        day("event_ts").alias("metric_date"), "device_id", "customer_id"
    ).agg(
        F.max(kind == "login").alias("has_login"),
        F.max(kind == "purchase_completed").alias("has_purchase"),
    )
    return (
        with_device_attributes(per_device, devices, how)
        .groupBy("metric_date", "device_type", "os", "customer_id")
        .agg(F.max("has_login").alias("has_login"), F.max("has_purchase").alias("has_purchase"))
        .groupBy("metric_date", "device_type", "os")
        .agg(
            count_if(F.col("has_login")).alias("login_users"),
            count_if(F.col("has_purchase")).alias("converted_users"),
        )
        .withColumn("conversion_rate_pct", pct("converted_users", "login_users"))
    )


def device_conversion(user_events: DataFrame, devices: DataFrame) -> DataFrame:
    """Per day, device type and OS: login-to-purchase conversion over events with a known device."""
    return _device_conversion_groups(user_events, devices, "inner")


def device_segmentation(user_events: DataFrame, devices: DataFrame, payments: DataFrame) -> DataFrame:
    """Conversion by event day and device, beside payments attributed through their transaction.

    A payment is paired with every distinct event carrying its transaction_id
    (one pair with no device when there is none) and counted under that
    event's device on the payment's day. Groups join on plain equality, so a
    NULL device type or OS never matches and gets NULL payment columns.
    """
    conv = _device_conversion_groups(user_events, devices, "left")
    events_per_txn = (
        user_events.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id", "device_id")
        .agg(F.count_distinct("event_id").alias("n_events"))
    )
    # Payments without a known device match no group below, so they need no row here.
    txn_devices = (
        with_device_attributes(events_per_txn, devices, "inner")
        .groupBy("transaction_id", "device_type", "os")
        .agg(F.sum("n_events").alias("n_events"))
    )
    # Payments are reduced to (transaction, day) counts first, so a transaction
    # with many attempts is one row on each side of the join.
    pay = (
        payments.groupBy("transaction_id", day("event_ts").alias("metric_date"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            count_if(clean_status("payment_status") == "SUCCESS").alias("ok"),
        )
        .join(txn_devices, "transaction_id", "left")
        .withColumn("w", F.coalesce("n_events", F.lit(1)))
        .groupBy("metric_date", "device_type", "os")
        .agg(
            F.sum(F.col("w") * F.col("n")).alias("payment_attempts"),
            F.sum(F.col("w") * F.col("ok")).alias("successful_payments"),
        )
        .withColumn("payment_success_rate_pct", pct("successful_payments", "payment_attempts"))
    )
    c, p = conv.alias("c"), pay.alias("p")
    cond = (
        (F.col("c.metric_date") == F.col("p.metric_date"))
        & (F.col("c.device_type") == F.col("p.device_type"))
        & (F.col("c.os") == F.col("p.os"))
    )
    return (
        c.join(p, cond, "left")
        .select(
            "c.metric_date",
            "c.device_type",
            "c.os",
            "c.login_users",
            "c.converted_users",
            "c.conversion_rate_pct",
            "p.payment_attempts",
            "p.successful_payments",
            "p.payment_success_rate_pct",
        )
        .orderBy(
            F.asc_nulls_first("metric_date"),
            F.asc_nulls_first("device_type"),
            F.asc_nulls_first("os"),
        )
    )


def signals_union(**parts: DataFrame) -> DataFrame:
    """Union of narrow per-source rows, each tagged with its source, for one global aggregate.

    Every part keeps its own columns; the others are NULL. Headline rows
    built this way are one aggregate over one union: no join of one-row
    results is needed.
    """
    columns: dict[str, str] = {}
    for df in parts.values():
        for name, dtype in df.dtypes:
            columns.setdefault(name, dtype)
    out = None
    for src, df in parts.items():
        row = df.select(
            F.lit(src).alias("src"),
            *[
                (F.col(c) if c in df.columns else F.lit(None).cast(t)).alias(c)
                for c, t in columns.items()
            ],
        )
        out = row if out is None else out.unionByName(row)
    return out


def overview_today(
    user_events: DataFrame, payments: DataFrame, txns: DataFrame, as_of: str | datetime
) -> DataFrame:
    """Exactly one headline row for the date of `as_of` (any event type counts as active)."""
    at = _as_datetime(as_of)
    d = datetime(at.year, at.month, at.day)
    kind = event_kind()
    users = (
        user_events.where(_day_range("event_ts", d))
        .groupBy("customer_id")
        .agg(
            F.max(kind == "login").alias("has_login"),
            F.max(kind == "purchase_completed").alias("has_purchase"),
        )
        .select("has_login", "has_purchase")
    )
    pay = payments.where(_day_range("event_ts", d)).select(
        (clean_status("payment_status") == "SUCCESS").alias("ok")
    )
    value = txns.where(_day_range("event_ts", d)).select("amount")
    newest = user_events.agg(F.max("event_ts").alias("newest"))
    rows = signals_union(users=users, pay=pay, value=value, newest=newest)
    src = F.col("src")
    return rows.agg(
        F.lit(d.date()).alias("metric_date"),
        count_if(src == "users").alias("daily_active_users"),
        pct(count_if(F.col("has_purchase")), count_if(F.col("has_login"))).alias("conversion_rate_pct"),
        pct(count_if(F.col("ok")), count_if(src == "pay")).alias("payment_success_rate_pct"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("gross_transaction_value"),
        whole_seconds_between(F.max("newest"), ts_literal(at)).alias("freshness_sec"),
    )


def live_activity_trend(
    user_events: DataFrame, as_of: str | datetime, minutes: int = 60
) -> DataFrame:
    """Per-minute activity since `as_of - minutes` (bound inclusive, no upper bound)."""
    at = _as_datetime(as_of)
    recent = user_events.where(F.col("event_ts") >= ts_literal(at - timedelta(minutes=minutes)))
    return activity_by_minute(recent)


def activity_by_minute(user_events: DataFrame) -> DataFrame:
    """Per minute: distinct customers, login sessions, purchase sessions and their ratio."""
    kind = event_kind()
    return (
        user_events.groupBy(minute("event_ts").alias("metric_minute"))
        .agg(
            F.count_distinct("customer_id").alias("active_users"),
            F.count_distinct(F.when(kind == "login", F.col("session_id"))).alias("login_sessions"),
            F.count_distinct(F.when(kind == "purchase_completed", F.col("session_id"))).alias(
                "purchase_sessions"
            ),
        )
        .withColumn("conversion_rate_pct", pct("purchase_sessions", "login_sessions"))
    )


def reconciliation_daily(txns: DataFrame) -> DataFrame:
    """Daily control totals: count, gross value over every status, completed and failed counts."""
    status = clean_status("transaction_status")
    return txns.groupBy(day("event_ts").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(22,2)").alias("gross_transaction_value"),
        count_if(status == "COMPLETED").alias("completed_transactions"),
        count_if(status == "FAILED").alias("failed_transactions"),
    )


def latest_event(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name and its newest event_ts (NULL for an empty table)."""
    return df.agg(F.max("event_ts").alias("latest_event_ts")).select(
        F.lit(table_name).alias("table_name"), "latest_event_ts"
    )


def freshness(
    user_events: DataFrame, txns: DataFrame, payments: DataFrame, as_of: str | datetime
) -> DataFrame:
    """Newest event and its age in whole seconds (toward zero) for the three fact tables."""
    at = ts_literal(_as_datetime(as_of))
    return (
        latest_event(user_events, "user_events")
        .unionByName(latest_event(txns, "transactions"))
        .unionByName(latest_event(payments, "payments"))
        .withColumn("freshness_sec", whole_seconds_between("latest_event_ts", at))
    )
