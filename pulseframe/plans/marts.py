"""Star-schema marts, segment KPIs and trends computed from the facts.

Unlike the dashboard roll-ups, these count each payment once. A payment's
device is the device of the earliest event of its transaction that has one
(by event_ts, then event_id); its region is its customer's.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.expr import (
    ACTIVE_EVENT_TYPES,
    FUNNEL_STEPS,
    clean_event_type,
    clean_status,
    count_if,
    day,
    event_kind,
    pct,
)
from ..operators.joins import hot_keys, join_dimension
from . import kpis

# ------------------------------------------------------------------ dimensions


def build_dimensions(
    customers: DataFrame, devices: DataFrame, regions: DataFrame, merchants: DataFrame
) -> dict[str, DataFrame]:
    """dim_customer, dim_device, dim_region and dim_merchant; the email hash is left out.

    Categorical text is normalised once here (segment and KYC status case,
    risk tier case, trimmed names) so that filters on it push down to the scan.
    """
    dim_region = regions.select("region_id", "country", "state", "city", "timezone")
    dim_customer = customers.select(
        "customer_id",
        F.trim(F.regexp_replace("full_name", r"\s+", " ")).alias("full_name"),
        F.lower(F.trim("customer_segment")).alias("customer_segment"),
        "signup_ts",
        "region_id",
        F.upper(F.trim("kyc_status")).alias("kyc_status"),
        "is_active",
    ).join(dim_region.select("region_id", "country", "state", "city"), "region_id", "left")
    dim_device = devices.select(
        "device_id", "customer_id", "device_type", "os", "app_version", "browser", "first_seen_ts"
    )
    dim_merchant = merchants.select(
        "merchant_id",
        F.trim("merchant_name").alias("merchant_name"),
        "merchant_category",
        "region_id",
        F.lower(F.trim("risk_tier")).alias("risk_tier"),
        "created_ts",
    )
    return {
        "dim_customer": dim_customer.select(
            "customer_id", "full_name", "customer_segment", "signup_ts", "region_id",
            "country", "state", "city", "kyc_status", "is_active",
        ),
        "dim_device": dim_device,
        "dim_region": dim_region,
        "dim_merchant": dim_merchant,
    }


# ----------------------------------------------------------------------- facts


def payment_devices(user_events: DataFrame) -> DataFrame:
    """transaction_id -> device_id of its earliest event (event_ts, event_id) that has a device.

    min_by aggregates partially before the shuffle, so a transaction with
    many events costs one row per map task.
    """
    return (
        user_events.where(F.col("transaction_id").isNotNull() & F.col("device_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min_by("device_id", F.struct("event_ts", "event_id")).alias("device_id"))
    )


def build_fact_payments(
    payments: DataFrame, txns: DataFrame, user_events: DataFrame, customers: DataFrame
) -> DataFrame:
    """One row per payment with date, device, region and merchant keys."""
    with_txn = payments.join(payment_devices(user_events), "transaction_id", "left").join(
        txns.select("transaction_id", "merchant_id"), "transaction_id", "left"
    )
    hot = hot_keys(payments.select("customer_id"), "customer_id", 0.05)
    return (
        join_dimension(with_txn, customers.select("customer_id", "region_id"), "customer_id", hot=hot)
        .select(
            "payment_id",
            "transaction_id",
            "customer_id",
            day("event_ts").alias("payment_date"),
            clean_status("payment_status").alias("payment_status"),
            "payment_method",
            "failure_reason",
            "processor_latency_ms",
            "event_ts",
            "device_id",
            "region_id",
            "merchant_id",
        )
    )


def build_fact_user_events(
    user_events: DataFrame, devices: DataFrame, customers: DataFrame, repeats: bool = True
) -> DataFrame:
    """One row per distinct event with date, region and device attributes; raw JSON left out.

    `repeats` tells whether an event_id may stand in several rows.
    """
    distinct = user_events.dropDuplicates(["event_id"]) if repeats else user_events
    events = distinct.select(
        "event_id",
        day("event_ts").alias("event_date"),
        "customer_id",
        "session_id",
        "device_id",
        clean_event_type().alias("event_type"),
        "merchant_id",
        "transaction_id",
        "event_ts",
    )
    # Raw events meet the dimensions here, so hot customers and devices are split off;
    # the hot keys are found on the raw key columns, a narrow scan.
    with_device = join_dimension(
        events, devices.select("device_id", "device_type", "os"), "device_id",
        hot=hot_keys(user_events.select("device_id"), "device_id", 0.05),
    )
    return join_dimension(
        with_device, customers.select("customer_id", "region_id"), "customer_id",
        hot=hot_keys(user_events.select("customer_id"), "customer_id", 0.05),
    ).select(
        "event_id", "event_date", "customer_id", "session_id", "device_id", "event_type",
        "merchant_id", "transaction_id", "event_ts", "region_id", "device_type", "os",
    )


def build_fact_transactions(
    txns: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """One row per transaction with its date, normalised status, customer region and merchant category."""
    with_region = join_dimension(txns, customers.select("customer_id", "region_id"), "customer_id")
    return (
        join_dimension(with_region, merchants.select("merchant_id", "merchant_category"), "merchant_id")
        .select(
            "transaction_id",
            day("event_ts").alias("transaction_date"),
            "customer_id",
            "merchant_id",
            "amount",
            "currency",
            clean_status("transaction_status").alias("transaction_status"),
            "channel",
            "event_ts",
            "created_ts",
            "region_id",
            "merchant_category",
        )
    )


# ---------------------------------------------------------------- daily trends


def _payments_daily(payments: DataFrame) -> DataFrame:
    status = clean_status("payment_status")
    return payments.groupBy(day("event_ts").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("payment_attempts"),
        count_if(status == "SUCCESS").alias("successful_payments"),
        count_if(status == "FAILED").alias("failed_payments"),
    )


def _txns_daily(txns: DataFrame) -> DataFrame:
    return txns.groupBy(day("event_ts").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(22,2)").alias("gross_transaction_value"),
    )


def kpi_daily_metrics(user_events: DataFrame, payments: DataFrame, txns: DataFrame) -> DataFrame:
    """One row per day with any events, payments or transactions; a missing source gives NULL."""
    dau = kpis.daily_active_users(user_events)
    conv = kpis.conversion_rate(user_events).select("metric_date", "conversion_rate_pct")
    return (
        dau.join(conv, "metric_date", "full")
        .join(_txns_daily(txns), "metric_date", "full")
        .join(_payments_daily(payments), "metric_date", "full")
        .select(
            "metric_date",
            "daily_active_users",
            "conversion_rate_pct",
            "transaction_count",
            "gross_transaction_value",
            "payment_attempts",
            "successful_payments",
            "failed_payments",
            pct("successful_payments", "payment_attempts").alias("payment_success_rate_pct"),
        )
    )


def day_over_day(daily: DataFrame) -> DataFrame:
    """Change of the main daily measures against the previous calendar day.

    The previous day is found by an equi-join on date - 1 rather than a
    window over all days, so no single task ever holds the whole history;
    a missing previous day gives NULL changes.
    """
    cur = daily.select(
        "metric_date", "daily_active_users", "transaction_count",
        "gross_transaction_value", "payment_success_rate_pct",
    )
    prev = cur.select(
        F.date_add("metric_date", 1).alias("metric_date"),
        *[F.col(c).alias(f"prev_{c}") for c in cur.columns if c != "metric_date"],
    )
    j = cur.join(prev, "metric_date", "left")
    return j.select(
        "metric_date",
        "daily_active_users",
        (F.col("daily_active_users") - F.col("prev_daily_active_users")).alias("dau_change"),
        "transaction_count",
        (F.col("transaction_count") - F.col("prev_transaction_count")).alias("transaction_count_change"),
        "gross_transaction_value",
        (F.col("gross_transaction_value") - F.col("prev_gross_transaction_value"))
        .cast("decimal(23,2)")
        .alias("gross_value_change"),
        "payment_success_rate_pct",
        F.round(
            F.col("payment_success_rate_pct") - F.col("prev_payment_success_rate_pct"), 2
        ).alias("success_rate_change_pp"),
    )


def trailing_metrics(
    user_events: DataFrame, payments: DataFrame, txns: DataFrame, windows=(7, 30)
) -> DataFrame:
    """Trailing-window totals per day; rates are recomputed from summed parts.

    Each daily row is copied to the days whose window contains it (at most
    max(windows) copies of one row per day), which turns the range frame into
    an aggregate over days and keeps the work spread over tasks. A day is
    reported if its own row is among the copies that reach it.
    """
    event_dates = user_events.select(day("event_ts").alias("metric_date")).distinct()
    daily = (
        event_dates.join(kpis.daily_active_users(user_events), "metric_date", "left")
        .join(_txns_daily(txns), "metric_date", "full")
        .join(_payments_daily(payments), "metric_date", "full")
    )
    spans = F.array(*[F.lit(w) for w in windows])
    spread = (
        daily.select("*", F.explode(spans).alias("window_days"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)).alias("k"))
        .withColumn("anchor_date", F.date_add("metric_date", F.col("k")))
        .drop("metric_date")
        .withColumnRenamed("anchor_date", "metric_date")
    )
    return (
        spread.where(F.col("metric_date").isNotNull())
        .groupBy("metric_date", F.col("window_days").cast("int").alias("window_days"))
        .agg(
            F.min("k").alias("_nearest"),
            F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("long").alias("transactions"),
            F.coalesce(F.sum("gross_transaction_value"), F.lit(0))
            .cast("decimal(22,2)")
            .alias("gross_transaction_value"),
            F.avg("daily_active_users").alias("avg_daily_active_users"),
            F.sum("payment_attempts").alias("_att"),
            F.sum("successful_payments").alias("_ok"),
        )
        .where(F.col("_nearest") == 0)
        .select(
            "metric_date",
            "window_days",
            "transactions",
            "gross_transaction_value",
            "avg_daily_active_users",
            pct(F.coalesce("_ok", F.lit(0)), F.coalesce("_att", F.lit(0))).alias(
                "payment_success_rate_pct"
            ),
        )
    )


# -------------------------------------------------------------------- segments


def active_users_by_segment(
    user_events: DataFrame, customers: DataFrame, regions: DataFrame
) -> DataFrame:
    """Daily active users by customer segment (trimmed, lower-cased) and region."""
    cust = customers.select(
        "customer_id", F.lower(F.trim("customer_segment")).alias("customer_segment"), "region_id"
    )
    return (
        user_events.where(event_kind().isin(*ACTIVE_EVENT_TYPES))
        .select(day("event_ts").alias("metric_date"), "customer_id")
        .distinct()
        .join(cust, "customer_id", "left")
        .join(regions.select("region_id", "city"), "region_id", "left")
        .groupBy("metric_date", "customer_segment", "region_id", "city")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .select("metric_date", "customer_segment", "region_id", "city", "active_users")
    )


def active_users_by(events_fact: DataFrame, dims: list[str]) -> DataFrame:
    """Daily active users by any attributes of the event fact (region_id, device_type, os, ...).

    Active events are login, payment_initiated and purchase_completed; a
    customer counts once per group and day.
    """
    return (
        events_fact.where(F.col("event_type").isin(*ACTIVE_EVENT_TYPES))
        .groupBy("event_date", *dims)
        .agg(F.count_distinct("customer_id").alias("active_users"))
        .withColumnRenamed("event_date", "metric_date")
    )


def conversion_by(events_fact: DataFrame, dims: list[str], unit: str = "customer") -> DataFrame:
    """Daily login-to-purchase conversion by attributes of the event fact, per customer or session.

    Both sides are counted independently within each (day, group): units
    with a login and units with a completed purchase.
    """
    key = {"customer": "customer_id", "session": "session_id"}[unit]
    kind = F.col("event_type")
    return (
        events_fact.groupBy("event_date", *dims, key)
        .agg(F.max(kind == "login").alias("login"), F.max(kind == "purchase_completed").alias("purchase"))
        .groupBy("event_date", *dims)
        .agg(count_if(F.col("login")).alias("login_units"), count_if(F.col("purchase")).alias("converted_units"))
        .withColumn("conversion_rate_pct", pct("converted_units", "login_units"))
        .withColumnRenamed("event_date", "metric_date")
    )


def conversion_by_merchant_category(user_events: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per day and merchant category: sessions viewing it, sessions purchasing there, and the rate."""
    kind = event_kind()
    per_merchant = (
        user_events.where(
            F.col("merchant_id").isNotNull() & kind.isin("view_merchant", "purchase_completed")
        )
        .groupBy(day("event_ts").alias("metric_date"), "merchant_id", "session_id")
        .agg(
            F.max(kind == "view_merchant").alias("viewed"),
            F.max(kind == "purchase_completed").alias("purchased"),
        )
    )
    return (
        per_merchant.join(merchants.select("merchant_id", "merchant_category"), "merchant_id")
        .groupBy("metric_date", "merchant_category", "session_id")
        .agg(F.max("viewed").alias("viewed"), F.max("purchased").alias("purchased"))
        .groupBy("metric_date", "merchant_category")
        .agg(
            count_if(F.col("viewed")).alias("viewing_sessions"),
            count_if(F.col("purchased")).alias("purchasing_sessions"),
        )
        .withColumn("conversion_rate_pct", pct("purchasing_sessions", "viewing_sessions"))
    )


def _customer_region(customers: DataFrame, regions: DataFrame, how: str) -> DataFrame:
    """customer_id -> region_id and city; `how="left"` keeps customers whose region is unknown."""
    r = regions.select(F.col("region_id").alias("r_id"), "city")
    return (
        customers.select("customer_id", "region_id")
        .join(r, F.col("region_id") == F.col("r_id"), how)
        .select("customer_id", F.col("r_id").alias("region_id"), "city")
    )


def payment_reliability(payments: DataFrame, customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Per day, region and method: attempts counted once, successes, failures and both rates."""
    status = clean_status("payment_status")
    per_customer = payments.groupBy(
        day("event_ts").alias("metric_date"), "customer_id", "payment_method"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        count_if(status == "SUCCESS").alias("ok"),
        count_if(status == "FAILED").alias("failed"),
    )
    return (
        per_customer.join(_customer_region(customers, regions, "left"), "customer_id", "left")
        .groupBy("metric_date", "region_id", "city", "payment_method")
        .agg(
            F.sum("n").alias("payment_attempts"),
            F.sum("ok").alias("successful_payments"),
            F.sum("failed").alias("failed_payments"),
        )
        .withColumn("success_rate_pct", pct("successful_payments", "payment_attempts"))
        .withColumn("failure_rate_pct", pct("failed_payments", "payment_attempts"))
    )


def failure_reasons_by_app_version(
    payments: DataFrame, user_events: DataFrame, devices: DataFrame
) -> DataFrame:
    """Failed payments per app version of the paying device and failure reason."""
    failed = (
        payments.where(clean_status("payment_status") == "FAILED")
        .groupBy("transaction_id", F.coalesce("failure_reason", F.lit("UNKNOWN")).alias("failure_reason"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        failed.join(payment_devices(user_events), "transaction_id", "left")
        .groupBy("device_id", "failure_reason")
        .agg(F.sum("n").alias("n"))
        .join(devices.select("device_id", "app_version"), "device_id", "left")
        .groupBy("app_version", "failure_reason")
        .agg(F.sum("n").alias("failed_payments"))
    )


def _value_per_region(txns: DataFrame, customers: DataFrame, regions: DataFrame, how: str):
    per_customer = txns.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v")
    )
    geo = customers.select("customer_id", "region_id").join(
        regions.select(F.col("region_id").alias("r_id"), "country", "state", "city"),
        F.col("region_id") == F.col("r_id"),
        how,
    ).select("customer_id", F.col("r_id").alias("region_id"), "country", "state", "city")
    return (
        per_customer.join(geo, "customer_id", how)
        .groupBy("region_id", "country", "state", "city")
        .agg(
            F.sum("n").alias("transaction_count"),
            F.sum("v").cast("decimal(22,2)").alias("gross_transaction_value"),
        )
    )


def transaction_value_by_region(txns: DataFrame, customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Gross value and count per region of the transacting customer; unknowns form one NULL group."""
    return _value_per_region(txns, customers, regions, "left").select(
        "region_id", "country", "state", "city", "transaction_count", "gross_transaction_value"
    )


def top_cities_by_value(
    txns: DataFrame, customers: DataFrame, regions: DataFrame, k: int = 10
) -> DataFrame:
    """The k regions with the highest gross transaction value (ties by region_id)."""
    top = (
        _value_per_region(txns, customers, regions, "inner")
        .orderBy(F.desc("gross_transaction_value"), "region_id")
        .limit(k)
    )
    w = Window.orderBy(F.desc("gross_transaction_value"), "region_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "region_id",
        "city",
        "gross_transaction_value",
        "transaction_count",
    )


def funnel_dropoff(user_events: DataFrame, unit: str = "session") -> DataFrame:
    """Per day and funnel step: units reached, units lost since the previous step, and drop rate.

    `unit` is "session" (distinct session_id, the default) or "customer"
    (distinct customer_id); the count column is named `sessions` either way.
    """
    steps = [(no, name, col) for (no, name), (_, col) in zip(FUNNEL_STEPS, kpis.FUNNEL_COLUMNS)]
    if unit == "session":
        daily = kpis.funnel_daily(user_events)
    else:
        kind = event_kind()
        daily = (
            user_events.groupBy(day("event_ts").alias("metric_date"), "customer_id")
            .agg(*[F.max(kind == name).alias(f"has_{name}") for _, name in FUNNEL_STEPS])
            .groupBy("metric_date")
            .agg(*[count_if(F.col(f"has_{name}")).alias(col) for _, name, col in steps])
        )
    rows = []
    for i, (no, name, c) in enumerate(steps):
        prev = F.col(steps[i - 1][2]) if i else F.lit(None).cast("long")
        rows.append(
            F.struct(
                F.lit(no).alias("step_no"),
                F.lit(name).alias("step"),
                F.col(c).alias("sessions"),
                (prev - F.col(c)).alias("lost_sessions"),
                pct(prev - F.col(c), prev).alias("drop_pct"),
            )
        )
    return daily.select("metric_date", F.inline(F.array(*rows)))


def weakest_segments(
    payments: DataFrame, customers: DataFrame, regions: DataFrame, k: int = 5
) -> DataFrame:
    """Per day, the k regions with the lowest success rate from per-attempt counts."""
    status = clean_status("payment_status")
    per_region = (
        payments.groupBy(day("event_ts").alias("metric_date"), "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), count_if(status == "SUCCESS").alias("ok"))
        .join(_customer_region(customers, regions, "inner"), "customer_id")
        .groupBy("metric_date", "region_id", "city")
        .agg(F.sum("n").alias("payment_attempts"), F.sum("ok").alias("ok"))
        .withColumn("success_rate_pct", pct("ok", "payment_attempts"))
    )
    w = Window.partitionBy("metric_date").orderBy("success_rate_pct", "region_id")
    return (
        per_region.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("metric_date", "rank", "region_id", "city", "payment_attempts", "success_rate_pct")
    )


def weakest_conversion_segments(
    user_events: DataFrame, customers: DataFrame, regions: DataFrame, devices: DataFrame, k: int = 5
) -> DataFrame:
    """Per day, the k cities, device platforms and customer segments with the lowest login-to-purchase conversion.

    Events are reduced to what each customer did on each device and day before
    any join; where a dimension is unknown, its events are left out of it.
    """
    kind = clean_event_type("event_type")
    did = [F.bool_or(kind == "login").alias("login"), F.bool_or(kind == "purchase_completed").alias("bought")]
    known = user_events.where(kind.isin("login", "purchase_completed"))
    used = known.groupBy(day("event_ts").alias("metric_date"), "customer_id", "device_id").agg(*did)
    merged = [F.bool_or("login").alias("login"), F.bool_or("bought").alias("bought")]
    people = customers.join(regions.select("region_id", "city"), "region_id", "left").select(
        "customer_id", F.array(F.struct(F.lit("city").alias("dimension"), F.col("city").alias("segment")), F.struct(F.lit("customer_segment").alias("dimension"), F.lower(F.trim("customer_segment")).alias("segment"))).alias("of")
    )
    by_person = used.groupBy("metric_date", "customer_id").agg(*merged).join(people, "customer_id").select("metric_date", "customer_id", "login", "bought", F.inline("of"))
    platform = F.concat_ws("/", "device_type", "os")
    by_device = used.where("device_id is not null").join(devices.select("device_id", platform.alias("segment")), "device_id")
    by_device = by_device.groupBy("metric_date", "customer_id", F.lit("platform").alias("dimension"), "segment").agg(*merged)
    counts = by_person.unionByName(by_device).where("segment is not null").groupBy("metric_date", "dimension", "segment").agg(
        count_if(F.col("login")).alias("login_users"), count_if(F.col("bought")).alias("converted_users")
    )
    rates = counts.where("login_users > 0").withColumn("conversion_rate_pct", pct("converted_users", "login_users"))
    lowest = Window.partitionBy("metric_date", "dimension").orderBy("conversion_rate_pct", "segment")
    return rates.withColumn("rank", F.row_number().over(lowest)).where(F.col("rank") <= k).select(
        "metric_date", "dimension", "rank", "segment", "login_users", "converted_users", "conversion_rate_pct"
    )


# ---------------------------------------------------------------- fact filters


@dataclass
class FactFilter:
    """Dashboard filter applied to the facts before any KPI. None means "any"."""

    date_from: str | None = None
    date_to: str | None = None
    region_ids: list[int] | None = None
    cities: list[str] | None = None
    device_types: list[str] | None = None
    oses: list[str] | None = None
    segments: list[str] | None = None
    methods: list[str] | None = None
    merchant_categories: list[str] | None = None


def _date_bounds(df: DataFrame, f: FactFilter) -> DataFrame:
    # Range predicates on the raw timestamp push down to the Parquet scan.
    if f.date_from:
        df = df.where(F.col("event_ts") >= F.lit(f.date_from).cast("timestamp_ntz"))
    if f.date_to:
        df = df.where(F.col("event_ts") < F.date_add(F.lit(f.date_to).cast("date"), 1).cast("timestamp_ntz"))
    return df


def filter_facts(
    f: FactFilter,
    user_events: DataFrame,
    payments: DataFrame,
    txns: DataFrame,
    customers: DataFrame,
    devices: DataFrame,
    regions: DataFrame,
    merchants: DataFrame,
) -> dict[str, DataFrame]:
    """Restrict events, payments and transactions by date and dimension filters.

    Dimension filters become semi-joins against the filtered dimension, so
    facts keep their own columns and are never multiplied. A payment's or
    transaction's device is that of its transaction's earliest event.
    """
    ev, pay, tx = _date_bounds(user_events, f), _date_bounds(payments, f), _date_bounds(txns, f)

    cust = customers.select(
        "customer_id", "region_id", F.lower(F.trim("customer_segment")).alias("customer_segment")
    )
    if f.region_ids is not None:
        cust = cust.where(F.col("region_id").isin(*f.region_ids))
    if f.cities is not None:
        cust = cust.join(regions.where(F.col("city").isin(*f.cities)).select("region_id"), "region_id", "left_semi")
    if f.segments is not None:
        cust = cust.where(F.col("customer_segment").isin(*[s.lower() for s in f.segments]))
    if f.region_ids is not None or f.cities is not None or f.segments is not None:
        keys = cust.select("customer_id")
        ev, pay, tx = (d.join(keys, "customer_id", "left_semi") for d in (ev, pay, tx))

    if f.device_types is not None or f.oses is not None:
        dev = devices
        if f.device_types is not None:
            dev = dev.where(F.col("device_type").isin(*f.device_types))
        if f.oses is not None:
            dev = dev.where(F.col("os").isin(*f.oses))
        dev_keys = dev.select("device_id")
        ev = ev.join(dev_keys, "device_id", "left_semi")
        txn_keys = payment_devices(user_events).join(dev_keys, "device_id", "left_semi").select("transaction_id")
        pay = pay.join(txn_keys, "transaction_id", "left_semi")
        tx = tx.join(txn_keys, "transaction_id", "left_semi")

    if f.methods is not None:
        pay = pay.where(F.col("payment_method").isin(*f.methods))

    if f.merchant_categories is not None:
        m_keys = merchants.where(F.col("merchant_category").isin(*f.merchant_categories)).select("merchant_id")
        ev = ev.join(m_keys, "merchant_id", "left_semi")
        tx = tx.join(m_keys, "merchant_id", "left_semi")
        # A payment may fall on another day than its transaction, so the undated transactions decide.
        of_merchants = txns.join(m_keys, "merchant_id", "left_semi").select("transaction_id")
        pay = pay.join(of_merchants, "transaction_id", "left_semi")
    return {"user_events": ev, "payments": pay, "txns": tx}


# ----------------------------------------------------- multi-level segmentation

GROUPING_SETS = (
    ("", ()),
    ("country", ("country",)),
    ("country,city", ("country", "city")),
    ("device_type", ("device_type",)),
    ("device_type,os", ("device_type", "os")),
    ("customer_segment", ("customer_segment",)),
)
SEGMENT_COLUMNS = ("country", "city", "device_type", "os", "customer_segment")


def _expand_sets(df: DataFrame) -> DataFrame:
    """Copy each row once per grouping set, NULLing the columns outside the set."""
    sets = F.array(*[F.lit(name) for name, _ in GROUPING_SETS])
    out = df.select("*", F.explode(sets).alias("grouping_set"))
    for c in SEGMENT_COLUMNS:
        members = [name for name, cols in GROUPING_SETS if c in cols]
        out = out.withColumn(c, F.when(F.col("grouping_set").isin(*members), F.col(c)))
    return out


def geo_device_segments(
    user_events: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    regions: DataFrame,
    devices: DataFrame,
) -> DataFrame:
    """Users, conversion and payment success over the whole period at six levels.

    Distinct users are counted per level from (customer, device) rows, so a
    customer counts once per group however many events it has; payments
    count once each. Facts are reduced before the dimension joins, and the
    six levels come from one expanded pass, not six scans.
    """
    cust = customers.select(
        "customer_id", "region_id", F.lower(F.trim("customer_segment")).alias("customer_segment")
    ).join(regions.select("region_id", "country", "city"), "region_id", "left").drop("region_id")
    kind = event_kind()
    ev = user_events.groupBy("customer_id", "device_id").agg(
        F.max(kind.isin(*ACTIVE_EVENT_TYPES)).alias("active"),
        F.max(kind == "login").alias("login"),
        F.max(kind == "purchase_completed").alias("purchase"),
    )
    ev = kpis.with_device_attributes(ev, devices, "left").join(cust, "customer_id", "left")
    users = (
        _expand_sets(ev)
        .groupBy("grouping_set", *SEGMENT_COLUMNS, "customer_id")
        .agg(F.max("active").alias("active"), F.max("login").alias("login"), F.max("purchase").alias("purchase"))
        .groupBy("grouping_set", *SEGMENT_COLUMNS)
        .agg(
            count_if(F.col("active")).alias("active_users"),
            count_if(F.col("login")).alias("login_users"),
            count_if(F.col("purchase")).alias("converted_users"),
        )
    )
    status = clean_status("payment_status")
    pay = (
        payments.groupBy("customer_id", "transaction_id")
        .agg(F.count(F.lit(1)).alias("n"), count_if(status == "SUCCESS").alias("ok"))
        .join(payment_devices(user_events), "transaction_id", "left")
        .groupBy("customer_id", "device_id")
        .agg(F.sum("n").alias("n"), F.sum("ok").alias("ok"))
    )
    pay = kpis.with_device_attributes(pay, devices, "left").join(cust, "customer_id", "left")
    pays = (
        _expand_sets(pay)
        .groupBy("grouping_set", *SEGMENT_COLUMNS)
        .agg(F.sum("n").alias("payment_attempts"), F.sum("ok").alias("successful_payments"))
    )
    keys = ["grouping_set", *SEGMENT_COLUMNS]
    u, p = users.alias("u"), pays.alias("p")
    cond = None
    for k in keys:
        c = F.col(f"u.{k}").eqNullSafe(F.col(f"p.{k}"))
        cond = c if cond is None else cond & c
    joined = u.join(p, cond, "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        *[F.coalesce(F.col(f"u.{k}"), F.col(f"p.{k}")).alias(k) for k in keys],
        F.coalesce("u.active_users", zero).alias("active_users"),
        F.coalesce("u.login_users", zero).alias("login_users"),
        F.coalesce("u.converted_users", zero).alias("converted_users"),
        pct(F.coalesce("u.converted_users", zero), F.coalesce("u.login_users", zero)).alias(
            "conversion_rate_pct"
        ),
        F.coalesce("p.payment_attempts", zero).alias("payment_attempts"),
        F.coalesce("p.successful_payments", zero).alias("successful_payments"),
        pct(F.coalesce("p.successful_payments", zero), F.coalesce("p.payment_attempts", zero)).alias(
            "payment_success_rate_pct"
        ),
    )


# ------------------------------------------------------------ approximate KPIs


def daily_user_sketches(user_events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of active customers per day (binary, mergeable).

    Sketches are built with partial aggregation and are a few KB per day
    whatever the traffic; stored, they answer distinct users over any range
    of days by a union instead of a rescan of the events.
    """
    return (
        user_events.where(event_kind().isin(*ACTIVE_EVENT_TYPES))
        .groupBy(day("event_ts").alias("metric_date"))
        .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("users_sketch"))
    )


def approx_daily_active_users(user_events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Daily active users estimated from daily HyperLogLog sketches (about 1% error at k=14).

    The set of days is exact; each count is the sketch's estimate.
    """
    return daily_user_sketches(user_events, lg_config_k).select(
        "metric_date", F.hll_sketch_estimate("users_sketch").alias("approx_daily_active_users")
    )


def approx_active_users_between(sketches: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct active users over the days start..end (inclusive) from stored daily sketches."""
    return (
        sketches.where(F.col("metric_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .agg(F.hll_union_agg("users_sketch", True).alias("s"))
        .select(F.hll_sketch_estimate("s").alias("approx_active_users"))
    )


def processor_latency_quantiles(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day and method: exact attempt count and approximate p50, p95 and p99 latency.

    percentile_approx keeps a bounded summary per group (rank error about
    n / accuracy) and merges partial summaries across tasks.
    """
    q = F.percentile_approx("processor_latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        payments.where(F.col("processor_latency_ms").isNotNull())
        .groupBy(day("event_ts").alias("metric_date"), "payment_method")
        .agg(F.count(F.lit(1)).alias("attempts"), q.alias("q"))
        .select(
            "metric_date",
            "payment_method",
            "attempts",
            F.col("q")[0].cast("int").alias("p50_ms"),
            F.col("q")[1].cast("int").alias("p95_ms"),
            F.col("q")[2].cast("int").alias("p99_ms"),
        )
    )


# ------------------------------------------------------------ further analyses


def payment_retry_outcomes(payments: DataFrame) -> DataFrame:
    """Per day of a transaction's first attempt: retries and recoveries after a failed first attempt.

    Attempts of one transaction are ordered by (event_ts, payment_id). A
    transaction is retried with two or more attempts, and recovered when its
    first attempt failed and its last one succeeded. Attempts are reduced per
    transaction with min_by/max_by, which aggregate partially before the shuffle.
    """
    status = clean_status("payment_status")
    order = F.struct("event_ts", "payment_id")
    per_txn = payments.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("event_ts").alias("first_ts"),
        F.min_by(status, order).alias("first_status"),
        F.max_by(status, order).alias("last_status"),
    )
    failed_first = F.col("first_status") == "FAILED"
    return (
        per_txn.groupBy(day("first_ts").alias("metric_date"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("attempts").alias("attempts"),
            count_if(F.col("attempts") > 1).alias("retried_transactions"),
            count_if(failed_first).alias("failed_first_transactions"),
            count_if(failed_first & (F.col("last_status") == "SUCCESS")).alias("recovered_transactions"),
        )
        .withColumn("recovery_rate_pct", pct("recovered_transactions", "failed_first_transactions"))
    )


def cohort_retention(user_events: DataFrame, customers: DataFrame) -> DataFrame:
    """Weekly retention of sign-up cohorts: active customers by weeks since their sign-up week.

    Weeks start on Monday. A customer is active in a week with any login,
    payment_initiated or purchase_completed event. Activity is reduced to
    distinct (customer, week) pairs before the customer join.
    """
    active_weeks = (
        user_events.where(event_kind().isin(*ACTIVE_EVENT_TYPES))
        .select("customer_id", F.trunc(day("event_ts"), "week").alias("activity_week"))
        .distinct()
    )
    cohorts = customers.select(
        "customer_id", F.trunc(day("signup_ts"), "week").alias("cohort_week")
    )
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active_weeks.join(cohorts, "customer_id")
        .withColumn("weeks_since_signup", (F.datediff("activity_week", "cohort_week") / 7).cast("int"))
        .where(F.col("weeks_since_signup") >= 0)
        .groupBy("cohort_week", "weeks_since_signup")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_week")
        .select(
            "cohort_week",
            "weeks_since_signup",
            "cohort_size",
            "active_customers",
            pct("active_customers", "cohort_size").alias("retention_pct"),
        )
    )


def merchant_risk_exposure(txns: DataFrame, payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per day and merchant risk tier (lower-cased): value, transactions and payment failure rate.

    Transactions and payments are reduced per (day, merchant) before the
    merchant join; payments take the merchant of their transaction, so
    attempts on unknown transactions fall out of the risk view.
    """
    tx = txns.groupBy(day("event_ts").alias("metric_date"), "merchant_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("value"),
    )
    status = clean_status("payment_status")
    pay = (
        payments.groupBy("transaction_id", day("event_ts").alias("metric_date"))
        .agg(F.count(F.lit(1)).alias("n"), count_if(status == "FAILED").alias("f"))
        .join(txns.select("transaction_id", "merchant_id"), "transaction_id")
        .groupBy("metric_date", "merchant_id")
        .agg(F.sum("n").alias("payment_attempts"), F.sum("f").alias("failed_payments"))
    )
    tier = merchants.select("merchant_id", F.lower(F.trim("risk_tier")).alias("risk_tier"))
    return (
        tx.join(pay, ["metric_date", "merchant_id"], "full")
        .join(tier, "merchant_id")
        .groupBy("metric_date", "risk_tier")
        .agg(
            F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("long").alias("transaction_count"),
            F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(22,2)").alias("gross_transaction_value"),
            F.coalesce(F.sum("payment_attempts"), F.lit(0)).cast("long").alias("payment_attempts"),
            F.coalesce(F.sum("failed_payments"), F.lit(0)).cast("long").alias("failed_payments"),
        )
        .withColumn("failure_rate_pct", pct("failed_payments", "payment_attempts"))
    )
