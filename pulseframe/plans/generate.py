"""Seed tables generated from row-number rules, at any size.

Every table is a `spark.range` projected through column expressions, so a
billion-row seed is as parallel as a ten-row one. Where the source seed drew
random amounts, a hash of the row number scaled to [0, 1) stands in, which
keeps reruns identical.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expr import clean_status, ts_literal

# The seed's eight regions: (country, state, city, time zone), ids 1 to 8 in this order.
SEED_REGIONS = [
    ("India", "Karnataka", "Bengaluru", "Asia/Kolkata"),
    ("India", "Maharashtra", "Mumbai", "Asia/Kolkata"),
    ("India", "Delhi", "Delhi", "Asia/Kolkata"),
    ("India", "Tamil Nadu", "Chennai", "Asia/Kolkata"),
    ("India", "Telangana", "Hyderabad", "Asia/Kolkata"),
    ("India", "Gujarat", "Ahmedabad", "Asia/Kolkata"),
    ("India", "West Bengal", "Kolkata", "Asia/Kolkata"),
    ("India", "Rajasthan", "Jaipur", "Asia/Kolkata"),
]

# Value lists the seed picks from with ELT(1 + n % len, ...), in ELT order.
SEGMENTS = ["mass", "premium", "student", "small_business"]
KYC_STATUSES = ["VERIFIED", "PENDING", "REVIEW"]
ACCOUNT_TYPES = ["wallet", "savings", "credit"]
MERCHANT_CATEGORIES = ["grocery", "travel", "food_delivery", "electronics", "education", "utilities"]
RISK_TIERS = ["low", "medium", "high"]
DEVICE_TYPES = ["mobile", "web", "tablet"]
OPERATING_SYSTEMS = ["Android", "iOS", "Windows", "macOS"]
BROWSERS = ["Chrome", "Safari", "Edge", "Firefox"]
CHANNELS = ["mobile_app", "web", "partner_api"]
PAYMENT_METHODS = ["upi", "card", "netbanking", "wallet", "bnpl"]
FAILURE_REASONS = ["INSUFFICIENT_FUNDS", "BANK_TIMEOUT", "RISK_DECLINED", "INVALID_METHOD", "NETWORK_ERROR"]
LEDGER_CITIES = ["Bengaluru", "Mumbai", "Delhi", "Chennai", "Hyderabad"]
ORDER_STATUSES = ["NEW", "PAID", "SHIPPED"]

# Funnel events per transaction outcome: (event type, seconds relative to the transaction).
COMPLETED_FUNNEL = [
    ("login", -4),
    ("view_merchant", -3),
    ("payment_initiated", -2),
    ("payment_success", -1),
    ("purchase_completed", 0),
]
FAILED_FUNNEL = [
    ("login", -4),
    ("view_merchant", -3),
    ("payment_initiated", -2),
    ("payment_failed", -1),
]
# Event types that carry the transaction id.
TRANSACTION_EVENTS = ("payment_initiated", "payment_success", "payment_failed", "purchase_completed")


def pick(values: list[str], n) -> F.Column:
    """values[n % len(values)], the seed's ELT(1 + n % len, ...)."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(n, F.lit(len(values))) + 1).cast("int"))


def unit_hash(tag: str, n) -> F.Column:
    """A deterministic stand-in for RAND(n): a hash of (tag, n) scaled to [0, 1)."""
    return F.pmod(F.xxhash64(F.lit(tag), n), F.lit(1_000_000)) / F.lit(1_000_000.0)


def _rows(spark: SparkSession, count: int) -> DataFrame:
    return spark.range(1, count + 1).withColumnRenamed("id", "n")


def generate_tables(
    spark: SparkSession,
    as_of: str | datetime,
    customers: int = 1000,
    merchants: int = 200,
    devices: int = 1200,
    transactions: int = 5000,
) -> dict[str, DataFrame]:
    """regions, customers, accounts, merchants, devices and transactions by the seed's rules.

    With the default sizes this is the seed itself; other sizes keep every
    rule and spread foreign keys over the generated keys.
    """
    at = as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of))
    now = ts_literal(at)
    n = F.col("n")
    regions = spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(SEED_REGIONS)],
        "region_id long, country string, state string, city string, timezone string",
    )
    cust = _rows(spark, customers).select(
        n.alias("customer_id"),
        F.concat(F.lit("Customer_"), n).alias("full_name"),
        F.sha2(F.concat(F.lit("customer_"), n, F.lit("@example.invalid")), 256).alias("email_hash"),
        pick(SEGMENTS, n).alias("customer_segment"),
        F.timestamp_add("DAY", -F.pmod(n, F.lit(180)), now).alias("signup_ts"),
        (1 + F.pmod(n, F.lit(8))).alias("region_id"),
        pick(KYC_STATUSES, n).alias("kyc_status"),
        (F.pmod(n, F.lit(20)) != 0).alias("is_active"),
    )
    accounts = cust.select(
        F.col("customer_id").alias("account_id"),
        "customer_id",
        pick(ACCOUNT_TYPES, F.col("customer_id")).alias("account_type"),
        F.round(1000 + unit_hash("balance", F.col("customer_id")) * 99000, 2)
        .cast("decimal(12,2)")
        .alias("balance"),
        F.lit("INR").alias("currency"),
        F.timestamp_add("HOUR", F.lit(1), F.col("signup_ts")).alias("opened_ts"),
        F.when(F.col("is_active"), "ACTIVE").otherwise("DORMANT").alias("status"),
    )
    merch = _rows(spark, merchants).select(
        n.alias("merchant_id"),
        F.concat(F.lit("Merchant_"), n).alias("merchant_name"),
        pick(MERCHANT_CATEGORIES, n).alias("merchant_category"),
        (1 + F.pmod(n, F.lit(8))).alias("region_id"),
        pick(RISK_TIERS, n).alias("risk_tier"),
        F.timestamp_add("DAY", -F.pmod(n, F.lit(365)), now).alias("created_ts"),
    )
    dev = _rows(spark, devices).select(
        n.alias("device_id"),
        (1 + F.pmod(n, F.lit(customers))).alias("customer_id"),
        pick(DEVICE_TYPES, n).alias("device_type"),
        pick(OPERATING_SYSTEMS, n).alias("os"),
        F.concat(F.lit("2026."), 1 + F.pmod(n, F.lit(5)), F.lit("."), F.pmod(n, F.lit(10))).alias("app_version"),
        pick(BROWSERS, n).alias("browser"),
        F.timestamp_add("DAY", -F.pmod(n, F.lit(120)), now).alias("first_seen_ts"),
    )
    ts = F.timestamp_add("SECOND", n - F.lit(transactions), now)
    txns = _rows(spark, transactions).select(
        n.alias("transaction_id"),
        (1 + F.pmod(n, F.lit(customers))).alias("customer_id"),
        (1 + F.pmod(n, F.lit(merchants))).alias("merchant_id"),
        F.round(50 + unit_hash("amount", n) * 25000, 2).cast("decimal(12,2)").alias("amount"),
        F.lit("INR").alias("currency"),
        F.when(F.pmod(n, F.lit(20)) == 0, "FAILED")
        .when(F.pmod(n, F.lit(17)) == 0, "REFUNDED")
        .otherwise("COMPLETED")
        .alias("transaction_status"),
        pick(CHANNELS, n).alias("channel"),
        ts.alias("event_ts"),
        ts.alias("created_ts"),
    )
    return {
        "regions": regions,
        "customers": cust,
        "accounts": accounts,
        "merchants": merch,
        "devices": dev,
        "txns": txns,
    }


def generate_ledger(
    spark: SparkSession, as_of: str | datetime, customers: int = 1000, orders: int = 5000
) -> dict[str, DataFrame]:
    """The replication demo's ledger: customers in five cities, one account each, orders."""
    at = as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of))
    now = ts_literal(at)
    n = F.col("n")
    cust = _rows(spark, customers).select(
        n.alias("id"),
        F.concat(F.lit("Customer_"), n).alias("name"),
        pick(LEDGER_CITIES, n).alias("city"),
        now.alias("created_at"),
    )
    acc = cust.select(
        F.col("id"),
        F.col("id").alias("customer_id"),
        F.round(10000 + unit_hash("ledger_balance", F.col("id")) * 90000, 2).cast("decimal(12,2)").alias("balance"),
        now.alias("updated_at"),
    )
    ords = _rows(spark, orders).select(
        n.alias("id"),
        (1 + F.pmod(n, F.lit(customers))).alias("customer_id"),
        F.round(100 + unit_hash("order_amount", n) * 9900, 2).cast("decimal(10,2)").alias("amount"),
        pick(ORDER_STATUSES, n).alias("status"),
        now.alias("event_ts"),
        now.alias("created_at"),
    )
    return {"ledger_customers": cust, "ledger_accounts": acc, "ledger_orders": ords}


def derive_payments(txns: DataFrame) -> DataFrame:
    """One payment per transaction, 100 ms later; failed only when the transaction failed."""
    tid = F.col("transaction_id")
    failed = clean_status("transaction_status") == "FAILED"
    return txns.select(
        "transaction_id",
        "customer_id",
        pick(PAYMENT_METHODS, tid).alias("payment_method"),
        F.when(failed, "FAILED").otherwise("SUCCESS").alias("payment_status"),
        F.when(failed, pick(FAILURE_REASONS, tid)).alias("failure_reason"),
        (F.lit(80) + F.pmod(tid, F.lit(900))).cast("int").alias("processor_latency_ms"),
        F.timestamp_add("MICROSECOND", F.lit(100_000), F.col("event_ts")).alias("event_ts"),
    )


def _funnel(steps) -> F.Column:
    return F.array(
        *[F.struct(F.lit(t).alias("event_type"), F.lit(off).alias("offset")) for t, off in steps]
    )


def expand_funnel_events(txns: DataFrame) -> DataFrame:
    """Funnel events per transaction in one scan: five for completed or refunded, four for failed."""
    status = clean_status("transaction_status")
    steps = (
        F.when(status.isin("COMPLETED", "REFUNDED"), _funnel(COMPLETED_FUNNEL))
        .when(status == "FAILED", _funnel(FAILED_FUNNEL))
        .otherwise(F.array().cast("array<struct<event_type:string,offset:int>>"))
    )
    exploded = txns.select(
        "customer_id", "merchant_id", "transaction_id", "channel", "event_ts",
        F.explode(steps).alias("step"),
    )
    return exploded.select(
        "customer_id",
        F.concat(
            F.lit("sess_"), F.col("customer_id"), F.lit("_"),
            F.floor(F.col("transaction_id") / 5).cast("long"),
        ).alias("session_id"),
        (1 + F.pmod(F.col("customer_id"), F.lit(1200))).alias("device_id"),
        F.col("step.event_type").alias("event_type"),
        "merchant_id",
        F.when(F.col("step.event_type").isin(*TRANSACTION_EVENTS), F.col("transaction_id")).alias(
            "transaction_id"
        ),
        F.timestamp_add("SECOND", F.col("step.offset"), F.col("event_ts")).alias("event_ts"),
        F.to_json(F.struct(F.col("channel").alias("channel"), F.lit(True).alias("synthetic"))).alias(
            "metadata_json"
        ),
    )
