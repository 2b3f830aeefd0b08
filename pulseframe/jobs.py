"""Runnable jobs: each takes a SparkSession and a table folder and returns a DataFrame.

The folder holds one `<table>.parquet` per table (see `sources.specs`). Jobs
read the tables with their declared schemas and hand them to the plan
functions in `plans`, `operators` and `streaming`, which do the work. Jobs that
write tables put them under the shared folder from `session.shared_dir`.

Two run parameters have defaults that fit the replica these jobs were built
for and can be changed per session:

* `pulseframe.as_of`: the poll time of the replica, used wherever a query
  measures age or looks back from "now";
* `pulseframe.load_start_seq`: the change-log position at which the full load
  started; change apply skips everything at or before it.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import cdc, compare, quality
from .plans import audit, generate, health, kpis, marts, questions, replication, rollups, sketches, warehouse
from .session import job_dir
from .streaming import aggregates, daily_kpis, ingest, monitor, replicate
from .sources import files, jdbc
from .sources.specs import FACT_CHANGES, SOURCE_NAMES, SOURCE_TABLES, SPECS
from .sources.tables import Tables, file_schemas, scan_table, stream_table

DEFAULT_AS_OF = "2026-03-28 23:59:59"
DEFAULT_LOAD_START_SEQ = 673920000000000000
DEFAULT_LOAD_START_TS = "2026-03-20 00:00:00"


def as_of(spark: SparkSession) -> str:
    return spark.conf.get("pulseframe.as_of", DEFAULT_AS_OF)


def load_start_seq(spark: SparkSession) -> int:
    return int(spark.conf.get("pulseframe.load_start_seq", str(DEFAULT_LOAD_START_SEQ)))


# ---------------------------------------------------------------- KPI queries


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per day among login, payment_initiated and purchase_completed events."""
    return kpis.daily_active_users(Tables(spark, root).user_events)


def conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per day: customers who logged in, customers who purchased, and their ratio."""
    return kpis.conversion_rate(Tables(spark, root).user_events)


def payment_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per day: payment attempts (every row), successful attempts and the success rate."""
    return kpis.payment_success_rate(Tables(spark, root).payments)


def failed_payments_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts per day, reason (NULL as UNKNOWN) and method, with mean latency."""
    return kpis.failed_payments_by_reason(Tables(spark, root).payments)


def funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, distinct sessions with each of the five funnel event types, counted independently."""
    return kpis.funnel_daily(Tables(spark, root).user_events)


def geo_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Per day and city: active users, and payments paired with each same-day event."""
    t = Tables(spark, root)
    return kpis.geo_segmentation(t.user_events, t.customers, t.regions, t.payments)


def geo_all_events(spark: SparkSession, root: str) -> DataFrame:
    """City segmentation in which every event type counts (the BI dataset's variant)."""
    t = Tables(spark, root)
    return kpis.geo_all_events(t.user_events, t.customers, t.regions, t.payments)


def device_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Conversion by event day and device, beside payments attributed through their transaction."""
    t = Tables(spark, root)
    return kpis.device_segmentation(t.user_events, t.devices, t.payments)


def device_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per day, device type and OS: login-to-purchase conversion over events with a known device."""
    t = Tables(spark, root)
    return kpis.device_conversion(t.user_events, t.devices)


def overview_today(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one headline row for the date of `as_of` (any event type counts as active)."""
    t = Tables(spark, root)
    return kpis.overview_today(t.user_events, t.payments, t.txns, as_of(spark))


def live_activity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute activity since `as_of - minutes` (bound inclusive, no upper bound)."""
    return kpis.live_activity_trend(Tables(spark, root).user_events, as_of(spark), minutes=60)


def reconciliation_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily control totals: count, gross value over every status, completed and failed counts."""
    return kpis.reconciliation_daily(Tables(spark, root).txns)


def freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest event and its age in whole seconds (toward zero) for the three fact tables."""
    t = Tables(spark, root)
    return kpis.freshness(t.user_events, t.txns, t.payments, as_of(spark))


# ------------------------------------------------------------ dashboard roll-ups


def headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row: each headline measure from its own latest day, and the smallest freshness."""
    t = Tables(spark, root)
    return rollups.headline_metrics(t.user_events, t.payments, t.txns, as_of(spark))


def recent_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The n highest transaction ids, newest first (a top-k, planned as TakeOrderedAndProject)."""
    return rollups.recent_transactions(Tables(spark, root).txns, n=25)


def failure_totals(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts per failure reason over the whole period."""
    return rollups.failure_totals(Tables(spark, root).payments)


def failures_by_reason_and_method(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts per failure reason and payment method over the whole period."""
    return rollups.failures_by_reason_and_method(Tables(spark, root).payments)


def latest_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The latest day's five funnel counts as five ordered rows; none for an empty feed."""
    return rollups.latest_funnel(Tables(spark, root).user_events)


def active_users_by_city(spark: SparkSession, root: str) -> DataFrame:
    """User-days per city name: daily active customers summed over all days."""
    t = Tables(spark, root)
    return rollups.active_users_by_city(t.user_events, t.customers, t.regions)


def city_payment_ranking(spark: SparkSession, root: str) -> DataFrame:
    """City-day rows of the city segmentation, worst payment success rate first, NULL last."""
    return rollups.city_payment_ranking(geo_segmentation(spark, root))


def geo_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per city: summed daily active users and the unweighted mean of daily success rates."""
    return rollups.geo_summary(geo_all_events(spark, root))


def device_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per device type and OS: summed daily users and the unweighted mean of daily rates."""
    return rollups.device_summary(device_conversion(spark, root))


def aggregate_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Daily payment volume and latency by method, as a dashboard visual would chart it."""
    pay = Tables(spark, root).payments.withColumn("attempts", F.lit(1))
    return rollups.aggregate_dataset(
        pay,
        dimensions=["payment_method"],
        measures={"attempts": "sum", "processor_latency_ms": ["avg", "min", "max"]},
        grain="day",
    )


# ------------------------------------------------------------------------ marts


def build_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Writes the four dimension tables; returns one row per table with its row count."""
    t = Tables(spark, root)
    dims = marts.build_dimensions(t.customers, t.devices, t.regions, t.merchants)
    out = job_dir(spark, "dimensions")
    counts = [(name, files.publish_counted(df, f"{out}/{name}")[1]) for name, df in dims.items()]
    return spark.createDataFrame(counts, "table_name string, rows_written long")


def build_fact_payments(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment with date, device, region and merchant keys."""
    t = Tables(spark, root)
    fact = marts.build_fact_payments(t.payments, t.txns, t.user_events, t.customers)
    return files.write_table(fact, job_dir(spark, "fact_payments"), ["payment_date"])


def build_fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction with its date, normalised status, customer region and merchant category."""
    t = Tables(spark, root)
    fact = marts.build_fact_transactions(t.txns, t.customers, t.merchants)
    return files.write_table(fact, job_dir(spark, "fact_transactions"), ["transaction_date"])


def build_fact_user_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct event with date, region and device attributes; raw JSON left out."""
    t = Tables(spark, root)
    fact = marts.build_fact_user_events(t.user_events, t.devices, t.customers)
    return files.write_table(fact, job_dir(spark, "fact_user_events"), ["event_date"])


def kpi_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row per day with any events, payments or transactions; a missing source gives NULL."""
    t = Tables(spark, root)
    daily = marts.kpi_daily_metrics(t.user_events, t.payments, t.txns)
    return files.write_table(daily, job_dir(spark, "kpi_daily_metrics"))


def day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Change of the main daily measures against the previous calendar day."""
    t = Tables(spark, root)
    return marts.day_over_day(marts.kpi_daily_metrics(t.user_events, t.payments, t.txns))


def trailing_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Trailing-window totals per day; rates are recomputed from summed parts."""
    t = Tables(spark, root)
    return marts.trailing_metrics(t.user_events, t.payments, t.txns, windows=(7, 30))


def active_users_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users by customer segment (trimmed, lower-cased) and region."""
    t = Tables(spark, root)
    return marts.active_users_by_segment(t.user_events, t.customers, t.regions)


def conversion_by_merchant_category(spark: SparkSession, root: str) -> DataFrame:
    """Per day and merchant category: sessions viewing it, sessions purchasing there, and the rate."""
    t = Tables(spark, root)
    return marts.conversion_by_merchant_category(t.user_events, t.merchants)


def payment_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Per day, region and method: attempts counted once, successes, failures and both rates."""
    t = Tables(spark, root)
    return marts.payment_reliability(t.payments, t.customers, t.regions)


def failure_reasons_by_app_version(spark: SparkSession, root: str) -> DataFrame:
    """Failed payments per app version of the paying device and failure reason."""
    t = Tables(spark, root)
    return marts.failure_reasons_by_app_version(t.payments, t.user_events, t.devices)


def transaction_value_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Gross value and count per region of the transacting customer; unknowns form one NULL group."""
    t = Tables(spark, root)
    return marts.transaction_value_by_region(t.txns, t.customers, t.regions)


def top_cities_by_value(spark: SparkSession, root: str) -> DataFrame:
    """The k regions with the highest gross transaction value (ties by region_id)."""
    t = Tables(spark, root)
    return marts.top_cities_by_value(t.txns, t.customers, t.regions, k=10)


def funnel_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """Per day and funnel step: units reached, units lost since the previous step, and drop rate."""
    return marts.funnel_dropoff(Tables(spark, root).user_events)


def weakest_segments(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the k regions with the lowest success rate from per-attempt counts."""
    t = Tables(spark, root)
    return marts.weakest_segments(t.payments, t.customers, t.regions, k=5)


def filter_facts(spark: SparkSession, root: str) -> DataFrame:
    """Payment success per day for mobile devices of premium customers in the month's second week."""
    t = Tables(spark, root)
    f = marts.FactFilter(
        date_from="2026-03-08", date_to="2026-03-14", device_types=["mobile"], segments=["premium"]
    )
    facts = marts.filter_facts(
        f, t.user_events, t.payments, t.txns, t.customers, t.devices, t.regions, t.merchants
    )
    return kpis.payment_success_rate(facts["payments"])


def geo_device_segments(spark: SparkSession, root: str) -> DataFrame:
    """Users, conversion and payment success over the whole period at six levels."""
    t = Tables(spark, root)
    return marts.geo_device_segments(t.user_events, t.payments, t.customers, t.regions, t.devices)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users from HyperLogLog++ sketches: bounded memory per day, mergeable."""
    return marts.approx_daily_active_users(Tables(spark, root).user_events)


def processor_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per day and method: exact attempt count and approximate p50, p95 and p99 latency."""
    return marts.processor_latency_quantiles(Tables(spark, root).payments)


# ----------------------------------------------------------------- replication


def load_replica_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Full load: validate each source table against its declaration and copy it as a replica.

    A table with a file that lacks a declared column or holds it in another type is
    reported failed and not written; the rest still load. Each replica is
    replaced by a new version with every row read. The load start position is
    recorded beside the replicas for the change-apply jobs.
    """
    t = Tables(spark, root)
    out = job_dir(spark, "replica")

    def load(name: str) -> tuple[str, int, str]:
        declared = {f.name.lower(): f.dataType for f in SPECS[name].schema.fields}
        for schema in file_schemas(spark, t.path(name)):
            found = {f.name.lower(): f.dataType for f in schema.fields}
            if not all(c in found and found[c] == dt for c, dt in declared.items()):
                return name, 0, "failed"
        return name, files.publish_counted(t.get(name), f"{out}/{name}")[1], "loaded"

    # Tables load independently; running them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(load, SOURCE_TABLES))
    spark.createDataFrame([(load_start_seq(spark),)], "load_start_seq long").write.mode(
        "overwrite").json(f"{out}/_load_start")
    return spark.createDataFrame(results, "table_name string, rows_loaded long, status string")


def replicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The accounts snapshot brought current with every change after the load start."""
    t = Tables(spark, root)
    rep = replication.replicate_accounts(t.accounts, t.account_changes, load_start_seq(spark))
    return files.write_table(rep, job_dir(spark, "replica_accounts"))


def replicate_orders(spark: SparkSession, root: str) -> DataFrame:
    """The orders ledger, empty at load start, built from its whole change log."""
    rep = replication.replicate_orders(Tables(spark, root).order_changes)
    return files.write_table(rep, job_dir(spark, "replica_orders"))


def replicate_atomic(spark: SparkSession, root: str) -> DataFrame:
    """Writes both replicas from the same transaction cut; returns them in one table."""
    t = Tables(spark, root)
    acc, orders = replication.atomic_replicas(
        t.accounts, t.account_changes, t.order_changes, load_start_seq(spark))
    out = job_dir(spark, "replica_atomic", fresh=True)
    acc = files.write_table(acc, f"{out}/accounts")
    orders = files.write_table(orders, f"{out}/orders")
    return cdc.replica_rows(acc, "accounts", "account_id", "balance").unionByName(
        cdc.replica_rows(orders, "orders", "id", "amount"))


ACCOUNTS_AS_OF_SEQ = 712800000000000000


def accounts_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Accounts at log position 712800000000000000 (commit time 2026-03-24 12:00:00)."""
    t = Tables(spark, root)
    up_to = int(spark.conf.get("pulseframe.up_to_seq", str(ACCOUNTS_AS_OF_SEQ)))
    return replication.accounts_as_of(
        t.accounts, t.account_changes, t.order_changes, load_start_seq(spark), up_to)


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes every version that each account has had since the load, with when it held."""
    t = Tables(spark, root)
    start = spark.conf.get("pulseframe.load_start_ts", DEFAULT_LOAD_START_TS)
    history = replication.account_history(t.accounts, t.account_changes, load_start_seq(spark), start)
    return files.write_table(history, job_dir(spark, "account_history"))


def overdraft_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which an account was overdrawn, with its lowest balance and the order that caused it."""
    t = Tables(spark, root)
    start = spark.conf.get("pulseframe.load_start_ts", DEFAULT_LOAD_START_TS)
    return replication.overdraft_periods(t.accounts, t.account_changes, t.order_changes, load_start_seq(spark), start)


def compact_changes(spark: SparkSession, root: str) -> DataFrame:
    """Account change log reduced to one net change per key, ready for a keyed merge."""
    return cdc.compact_changes(Tables(spark, root).account_changes, "account_id")


def post_orders(spark: SparkSession, root: str) -> DataFrame:
    """Appends TXN orders to the folder's orders table and writes the debited accounts.

    The orders table is kept between runs; orders that it already holds are not appended again.
    Accounts are debited by the orders of the given log, whatever the table holds from earlier runs.
    """
    t = Tables(spark, root)
    orders = replication.txn_orders(t.order_changes)
    table = f"{job_dir(spark, 'orders')}/{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    held = files.read_if_any(spark, table, orders.schema)
    orders.join(held.select("seq"), "seq", "left_anti").select(*orders.columns).write.mode("append").parquet(table)
    posted = replication.post_orders(t.accounts, orders.drop("seq"))
    return files.write_table(posted, f"{job_dir(spark, 'post_orders', fresh=True)}/accounts_debited")


def verify_posting(spark: SparkSession, root: str) -> DataFrame:
    """Latest TXN order per customer beside each of that customer's account balances."""
    t = Tables(spark, root)
    acc, orders = replication.atomic_replicas(
        t.accounts, t.account_changes, t.order_changes, load_start_seq(spark))
    return replication.verify_posting(orders, acc)


def land_raw_changes(spark: SparkSession, root: str) -> DataFrame:
    """Appends both change logs to the raw layer by table and commit date; returns rows per date."""
    t = Tables(spark, root)
    raw = job_dir(spark, "raw")
    return files.land_raw(t.account_changes, raw, "accounts").unionByName(
        files.land_raw(t.order_changes, raw, "orders"))


def live_order_lag(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-id LIVE orders of the orders replica with their age at poll time."""
    orders = replication.replicate_orders(Tables(spark, root).order_changes)
    return replication.live_order_lag(orders, as_of(spark), n=10)


def live_order_lag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and maximum age at poll time of LIVE orders of the last minute."""
    orders = replication.replicate_orders(Tables(spark, root).order_changes)
    return replication.live_order_lag_summary(orders, as_of(spark), lookback_sec=60)


# ---------------------------------------------------------------------- health


def _change_clocks(t: Tables) -> DataFrame:
    cols = ["seq", "op", "commit_ts", "capture_ts", "apply_ts"]
    return t.account_changes.select(*cols).unionByName(t.order_changes.select(*cols))


def row_lag(spark: SparkSession, root: str) -> DataFrame:
    """The n highest-id transactions newer than `as_of - lookback` with their age when polled."""
    return health.row_lag(Tables(spark, root).txns, as_of(spark), lookback_sec=120, n=10)


def lag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and maximum age of the transactions newer than `as_of - lookback`."""
    return health.lag_summary(Tables(spark, root).txns, as_of(spark), lookback_sec=120)


def cdc_latency(spark: SparkSession, root: str) -> DataFrame:
    """Commit-to-apply and commit-to-capture latency per period of apply time."""
    return health.cdc_latency(_change_clocks(Tables(spark, root)), as_of(spark), 10, 300)


REPLICATED_TABLES = (
    "regions", "customers", "merchants", "devices", "accounts", "txns", "payments",
    "user_events", "account_changes", "order_changes",
)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per named table with its row count (repeated rows included)."""
    t = Tables(spark, root)
    return health.table_row_counts({n: t.get(n) for n in REPLICATED_TABLES})


def replication_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per replicated table: changes by operation, applied and pending, and commit times."""
    t = Tables(spark, root)
    return health.replication_stats(
        {"accounts": t.account_changes, "orders": t.order_changes}, load_start_seq(spark))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns added, removed, retyped or moved in any file of each table against its declared schema."""
    t = Tables(spark, root)
    found = {name: file_schemas(spark, t.path(name)) for name in SPECS}
    return quality.drift_in_files(spark, {name: spec.schema for name, spec in SPECS.items()}, found)


def freshness_sla(spark: SparkSession, root: str) -> DataFrame:
    """Freshness per fact table against the SLA (met below it) and the alert (above it)."""
    t = Tables(spark, root)
    return health.freshness_sla(t.user_events, t.txns, t.payments, as_of(spark))


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Compares txns and payments with the copies read at the target, `facts_copy`."""
    t = Tables(spark, root)
    copies = spark.read.parquet(t.path("facts_copy"))
    results = None
    for name, amount, status in (("txns", "amount", "transaction_status"),
                                 ("payments", None, "payment_status")):
        image = name[:-1]
        replica = copies.where(F.col(image).isNotNull()).select(f"{image}.*")
        r = health.reconcile(t.get(name), replica, SOURCE_NAMES.get(name, name), amount, status)
        results = r if results is None else results.unionByName(r)
    return results


def validate_replica_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction and payment that is missing, extra or changed in the copies read at the target."""
    t = Tables(spark, root)
    copies = spark.read.parquet(t.path("facts_copy"))
    results = []
    for name in ("txns", "payments"):
        image, key = name[:-1], SPECS[name].key
        newest = copies.where(F.col(f"{image}.{key}").isNotNull()).groupBy(F.col(f"{image}.{key}").alias("k")).agg(F.max_by(image, "copy_id").alias("row"))
        differences = compare.row_differences(t.get(name), newest.select("row.*"), key)
        results.append(differences.select(F.lit(SOURCE_NAMES.get(name, name)).alias("table_name"), *differences.columns))
    return results[0].unionByName(results[1])


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Every reference between the source tables, with the rows and keys that point to nothing."""
    t = Tables(spark, root)
    tables = {name: t.get(name) for name in SOURCE_TABLES}
    columns = ["event_id", *(c for c, table, _ in audit.REFERENCES if table == "user_events")]
    tables["user_events"] = quality.drop_repeats(t.user_events.select(*columns), "event_id")
    return audit.check_references(tables)


def explain_success_change(spark: SparkSession, root: str) -> DataFrame:
    """Each day's change in payment success, split by payment method, city and merchant category."""
    t = Tables(spark, root)
    return audit.explain_success_change(t.payments, t.customers, t.regions, t.txns, t.merchants)


def evaluate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The five alert rules over task reports, change clocks, freshness, target copies and rejected events."""
    t = Tables(spark, root)
    return health.evaluate_alerts(
        spark.read.parquet(t.path("task_reports")), _change_clocks(t), t.user_events, t.txns, t.payments,
        spark.read.parquet(t.path("facts_copy")), as_of(spark))


# ---------------------------------------------------------------- data quality


def ingest_user_events(spark: SparkSession, root: str) -> DataFrame:
    """Writes cleaned events and rejects with reasons in one pass; returns the accepted events.

    Accepted rows land under `events/status=accepted`, rejected ones under
    `events/status=rejected`, both by event date; counts per reason go to
    `rejected_counts`.
    """
    events = Tables(spark, root).user_events
    checked = quality.event_reasons(quality.drop_repeats(events, "event_id")).withColumn(
        "event_date", F.to_date("event_ts"))
    out = job_dir(spark, "ingest_user_events", fresh=True)
    accepted, rejected = quality.write_checked(checked, f"{out}/events", "event_date")
    rejected.select(F.explode("reasons").alias("reason")).groupBy("reason").count().write.mode(
        "overwrite").parquet(f"{out}/rejected_counts")
    columns = [c for c in events.columns] + ["event_date"]
    return accepted.select(*columns)


def ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    """Writes cleaned payments by payment date and rejects with reasons; returns the accepted."""
    payments = Tables(spark, root).payments
    checked = quality.payment_reasons(payments).withColumn("payment_date", F.to_date("event_ts"))
    out = job_dir(spark, "ingest_payments", fresh=True)
    accepted, _ = quality.write_checked(checked, f"{out}/payments", "payment_date")
    return accepted.select(*payments.columns, "payment_date")


def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    """Writes valid and rejected event rows separately; returns rejects per reason."""
    events = Tables(spark, root).user_events
    checked = quality.event_reasons(quality.drop_repeats(events, "event_id")).withColumn(
        "event_date", F.to_date("event_ts"))
    out = job_dir(spark, "quarantine_records", fresh=True)
    _, rejected = quality.write_checked(checked, f"{out}/events", "event_date")
    return quality.rejection_summary(rejected, "event_id")


# ------------------------------------------------------------------ sources and sinks


def export_kpi_csv(spark: SparkSession, root: str) -> DataFrame:
    """Exports the daily payment success rate as CSV and returns the export read back."""
    result = kpis.payment_success_rate(Tables(spark, root).payments)
    path = job_dir(spark, "exports", fresh=True) + "/payment_success_rate_csv"
    files.export_csv(result, path)
    return files.read_csv(spark, path, result.schema)


# ------------------------------------------------------------------- questions


def question_terms(spark: SparkSession, root: str) -> DataFrame:
    """One row per question: question_id and its term set."""
    return questions.question_terms(Tables(spark, root).questions)


def route_questions(spark: SparkSession, root: str) -> DataFrame:
    """Best catalog entry per question by shared terms; ties go to the smaller position."""
    t = Tables(spark, root)
    return questions.route_questions(t.questions, t.query_catalog)


def kpi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The first `limit` rows of eight KPIs as JSON objects: query_id, position, row_json."""
    t = Tables(spark, root)
    return questions.kpi_snapshot(
        t.user_events, t.payments, t.txns, t.customers, t.regions, t.devices, as_of(spark), limit=5)


def answer_questions(spark: SparkSession, root: str) -> DataFrame:
    """Each routed question with its metric's first rows and the metric's fixed note."""
    t = Tables(spark, root)
    routed = questions.route_questions(t.questions, t.query_catalog)
    snapshot = questions.kpi_snapshot(
        t.user_events, t.payments, t.txns, t.customers, t.regions, t.devices, as_of(spark), limit=20)
    return questions.answer_questions(routed, snapshot)


def answer_dated_questions(spark: SparkSession, root: str) -> DataFrame:
    """Active users, conversion or payment success for the period that each logged question names."""
    t = Tables(spark, root)
    routed = questions.route_questions(t.questions, t.query_catalog)
    return questions.answer_dated_questions(routed, questions.named_periods(t.questions), t.user_events, t.payments)


def tag_questions(spark: SparkSession, root: str) -> DataFrame:
    """Measures, dimensions and values each logged question names, by synonym or value."""
    t = Tables(spark, root)
    vocab = questions.vocabulary(t.regions, t.devices, t.payments)
    return questions.tag_questions(t.questions, vocab)


def flag_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily payment success rows flagged for low volume and for stale payments data."""
    return questions.flag_metrics(Tables(spark, root).payments, as_of(spark), 30, 300)


# -------------------------------------------------------------- seed generation


def generate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Generates seed tables as large as the given ones and writes them; returns row counts.

    Sizes come from the row counts of the folder's customers, merchants,
    devices and txns, so the generated seed grows with the data it mirrors.
    """
    t = Tables(spark, root)
    sizes = [t.get(name).count() for name in ("customers", "merchants", "devices", "txns")]
    tables = generate.generate_tables(
        spark, as_of(spark), customers=max(sizes[0], 1), merchants=max(sizes[1], 1),
        devices=sizes[2], transactions=sizes[3])
    tables.update(generate.generate_ledger(spark, as_of(spark), customers=max(sizes[0], 1),
                                           orders=sizes[3]))
    out = job_dir(spark, "generated", fresh=True)
    counts = [(name, files.write_counted(df, f"{out}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, rows_written long")


def derive_payments(spark: SparkSession, root: str) -> DataFrame:
    """One payment per transaction, 100 ms later; failed only when the transaction failed."""
    return generate.derive_payments(Tables(spark, root).txns)


def expand_funnel_events(spark: SparkSession, root: str) -> DataFrame:
    """Funnel events per transaction in one scan: five for completed or refunded, four for failed."""
    return generate.expand_funnel_events(Tables(spark, root).txns)


# ------------------------------------------------------------------- streaming
#
# Each streaming job reads its tables as streams, runs until everything
# present is processed (trigger availableNow) with a fresh checkpoint under
# the shared folder, and returns the result table it maintains.


def _stream_root(spark: SparkSession, name: str) -> tuple[str, str]:
    base = job_dir(spark, name, fresh=True)
    return f"{base}/out", f"{base}/checkpoint"


def _replicate(spark: SparkSession, root: str, job: str) -> replicate.ReplicaStream:
    t = Tables(spark, root)
    out, ckpt = _stream_root(spark, job)
    query, state = replicate.start_replication(
        spark,
        t.accounts,
        stream_table(spark, t.path("account_changes"), "account_changes"),
        stream_table(spark, t.path("order_changes"), "order_changes"),
        load_start_seq(spark),
        out,
        ckpt,
    )
    query.awaitTermination()
    return state


def stream_replicate(spark: SparkSession, root: str) -> DataFrame:
    """Both replicas kept current from the change logs as streams, in whole transactions."""
    return _replicate(spark, root, "stream_replicate").result()


def stream_replica_tables(spark: SparkSession, root: str) -> DataFrame:
    """The streamed replicas published together as typed tables; returns the accounts table."""
    state = _replicate(spark, root, "stream_replica_tables")
    state.publish_tables()
    return state.read_tables()["accounts"]


def stream_activity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute activity kept current from the event feed as a stream, late rows included."""
    t = Tables(spark, root)
    out, ckpt = _stream_root(spark, "stream_activity_trend")
    keys = aggregates.activity_keys(stream_table(spark, t.path("user_events"), "user_events"))
    aggregates.run_counts(spark, keys, out, ckpt).awaitTermination()
    return aggregates.read_activity_trend(spark, out)


def stream_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact daily active users kept current from the event feed as a stream."""
    t = Tables(spark, root)
    out, ckpt = _stream_root(spark, "stream_daily_active_users")
    keys = aggregates.daily_user_keys(stream_table(spark, t.path("user_events"), "user_events"))
    aggregates.run_counts(spark, keys, out, ckpt).awaitTermination()
    return aggregates.read_daily_active_users(spark, out)


def stream_ingest_user_events(spark: SparkSession, root: str) -> DataFrame:
    """The event feed cleaned continuously into the events fact and a quarantine table."""
    t = Tables(spark, root)
    out, ckpt = _stream_root(spark, "stream_ingest_user_events")
    events = stream_table(spark, t.path("user_events"), "user_events")
    ingest.ingest_events_stream(spark, events, out, ckpt).awaitTermination()
    return ingest.read_events(spark, out)


def stream_lag_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Lag per replicated table and fact freshness, appended after every micro-batch."""
    t = Tables(spark, root)
    out, ckpt = _stream_root(spark, "stream_lag_monitor")
    cols = ["seq", "commit_ts", "apply_ts"]
    changes = stream_table(spark, t.path("account_changes"), "account_changes").select(
        F.lit("accounts").alias("table_name"), *cols
    ).unionByName(
        stream_table(spark, t.path("order_changes"), "order_changes").select(
            F.lit("orders").alias("table_name"), *cols)
    )

    def facts() -> list[DataFrame]:
        now = Tables(spark, root)
        return [now.user_events, now.txns, now.payments]

    monitor.start_lag_monitor(changes, facts, lambda: as_of(spark), out, ckpt).awaitTermination()
    return spark.read.parquet(out).select(*monitor.MONITOR_COLUMNS)


def stream_refresh_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily event KPIs kept equal to a full re-query as events arrive, late ones included."""
    t = Tables(spark, root)
    out, ckpt = _stream_root(spark, "stream_refresh_kpis")
    events = stream_table(spark, t.path("user_events"), "user_events")
    monitor.start_kpi_refresh(spark, monitor.as_insert_changes(events), out, ckpt).awaitTermination()
    return monitor.read_daily_event_kpis(spark, out)


def stream_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily users, transactions and payments kept current while rows of all facts are inserted, updated and deleted."""
    t = Tables(spark, root)
    out, ckpt = _stream_root(spark, "stream_daily_kpis")
    changes = stream_table(spark, t.path("fact_changes"), FACT_CHANGES)
    query, state = daily_kpis.start_daily_kpis(spark, (t.txns, t.payments, t.user_events), changes, out, ckpt)
    query.awaitTermination()
    return state.result()


# ------------------------------------------------------------ relational targets
#
# The JDBC URL comes from `pulseframe.jdbc.url`. Unset, an in-memory Derby
# database inside the Spark JVM stands in: it needs no server, but only this
# process (local mode) can see it.

EMBEDDED_JDBC_URL = "jdbc:derby:memory:pulseframe;create=true"
JDBC_PROPS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _jdbc(spark: SparkSession) -> tuple[str, dict]:
    url = spark.conf.get("pulseframe.jdbc.url", None)
    if url:
        driver = spark.conf.get("pulseframe.jdbc.driver", None)
        return url, ({"driver": driver} if driver else {})
    return EMBEDDED_JDBC_URL, dict(JDBC_PROPS)


def jdbc_sink(spark: SparkSession, root: str) -> DataFrame:
    """Writes the daily reconciliation totals to a relational table; returns them read back."""
    url, props = _jdbc(spark)
    kpi = kpis.reconciliation_daily(Tables(spark, root).txns)
    jdbc.jdbc_sink(kpi, url, "RECONCILIATION_DAILY", mode="overwrite", props=props, batch_size=10_000)
    return spark.read.jdbc(url, "RECONCILIATION_DAILY", properties=props).toDF(*kpi.columns)


def jdbc_source(spark: SparkSession, root: str) -> DataFrame:
    """Reads the transactions of the relational source in key ranges.

    A source that `pulseframe.jdbc.url` names is only read. The embedded
    database starts empty, so it is filled from the folder's transactions first.
    """
    url, props = _jdbc(spark)
    txns = Tables(spark, root).txns
    if url == EMBEDDED_JDBC_URL:
        jdbc.jdbc_sink(txns, url, "TRANSACTIONS", mode="overwrite", props=props, batch_size=10_000)
    read = jdbc.jdbc_source(spark, url, "TRANSACTIONS", "transaction_id", partitions=8, props=props)
    return read.toDF(*txns.columns)


# ------------------------------------------------------------------ KPI refresh

REFRESHED_KPIS = (
    "daily_active_users", "conversion_rate", "payment_success_rate", "failed_payments_by_reason",
    "funnel_daily", "geo_segmentation", "device_segmentation", "reconciliation_daily", "freshness",
)


def refresh_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Computes the nine KPIs from one read of the facts and publishes each as a new version.

    The inputs are resolved once (one file listing each) and kept in memory
    and on disk for all nine plans, so every KPI sees the same snapshot.
    Each KPI table is written to a new version folder and published only
    when complete; readers never see a half-written table.
    """
    from pyspark import StorageLevel

    t = Tables(spark, root)
    ev = t.user_events.select("event_id", "customer_id", "session_id", "device_id", "event_type",
                              "transaction_id", "event_ts").persist(StorageLevel.MEMORY_AND_DISK)
    pay = t.payments.persist(StorageLevel.MEMORY_AND_DISK)
    tx = t.txns.select("transaction_status", "amount", "event_ts").persist(StorageLevel.MEMORY_AND_DISK)
    dev = t.devices.select("device_id", "device_type", "os").persist(StorageLevel.MEMORY_AND_DISK)
    cust, reg, cached = t.customers, t.regions, (ev, pay, tx, dev)
    results = {
        "daily_active_users": kpis.daily_active_users(ev),
        "conversion_rate": kpis.conversion_rate(ev),
        "payment_success_rate": kpis.payment_success_rate(pay),
        "failed_payments_by_reason": kpis.failed_payments_by_reason(pay),
        "funnel_daily": kpis.funnel_daily(ev),
        "geo_segmentation": kpis.geo_segmentation(ev, cust, reg, pay),
        "device_segmentation": kpis.device_segmentation(ev, dev, pay),
        "reconciliation_daily": kpis.reconciliation_daily(tx),
        "freshness": kpis.freshness(ev, tx, pay, as_of(spark)),
    }
    base = job_dir(spark, "kpis")

    def publish(name: str) -> tuple[str, int]:
        return name, files.publish_counted(results[name], f"{base}/{name}")[1]

    # The nine writes are independent Spark jobs; submitting them together lets
    # the scheduler overlap their stages instead of leaving cores idle between them.
    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            # KPIs that start together would each read what is not cached yet. Freshness
            # needs every fact table once, so it goes first and fills the cache.
            devices_cached = pool.submit(dev.count)
            newest = publish("freshness")
            devices_cached.result()
            counts = [*pool.map(publish, (name for name in REFRESHED_KPIS if name != "freshness")), newest]
    finally:
        for df in cached:
            df.unpersist()
    return spark.createDataFrame(counts, "kpi_name string, rows_written long")


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Facts brought up to date from their change log, then dimensions, facts and a daily city table published together.

    Returns the daily city table of the version that was published.
    """
    t = Tables(spark, root)
    sources = {name: t.get(name) for name in warehouse.SOURCES}
    out = job_dir(spark, "warehouse")
    version = warehouse.refresh(sources, scan_table(spark, t.path("fact_changes"), FACT_CHANGES), out)
    return warehouse.read(spark, out, "daily_city", version)


# ------------------------------------------------------------ further analyses


def payment_retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per day of a transaction's first attempt: retries and recoveries after a failed first attempt."""
    return marts.payment_retry_outcomes(Tables(spark, root).payments)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of sign-up cohorts: active customers by weeks since their sign-up week."""
    t = Tables(spark, root)
    return marts.cohort_retention(t.user_events, t.customers)


def merchant_risk_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per day and merchant risk tier (lower-cased): value, transactions and payment failure rate."""
    t = Tables(spark, root)
    return marts.merchant_risk_exposure(t.txns, t.payments, t.merchants)


def late_event_share(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the share of events that arrived after a newer one, and the worst delay."""
    return audit.late_event_share(Tables(spark, root).user_events)


def repeated_delivery_share(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day, the share of rows that were delivered more than once."""
    t = Tables(spark, root)
    logs = {name: (spark.read.parquet(t.path(name)), "seq", "commit_ts") for name in ("account_changes", "order_changes", "fact_changes")}
    reports = spark.read.parquet(t.path("task_reports"))
    return audit.repeated_delivery_share(
        {"user_events": (t.user_events, "event_id", "event_ts"), **logs, "task_reports": (reports, "report_id", "reported_ts")}
    )


def session_funnel_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Per day, sessions that reach each funnel step in order."""
    return audit.session_funnel_ordered(Tables(spark, root).user_events)


def full_load_progress(spark: SparkSession, root: str) -> DataFrame:
    """Progress of every replication task's full load."""
    return audit.full_load_progress(spark.read.parquet(Tables(spark, root).path("task_reports")), as_of(spark))


def replica_balance_drift(spark: SparkSession, root: str) -> DataFrame:
    """Balances read at the target against the snapshot plus all logged changes."""
    t = Tables(spark, root)
    copy = spark.read.parquet(t.path("accounts_copy"))
    return audit.replica_balance_drift(t.accounts, t.account_changes, copy, load_start_seq(spark))


def failure_reasons_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Failed payments per region and reason."""
    t = Tables(spark, root)
    return audit.failure_reasons_by_region(t.payments, t.customers, t.regions)


def payment_success_by_os(spark: SparkSession, root: str) -> DataFrame:
    """Payment success per day and operating system."""
    t = Tables(spark, root)
    return audit.payment_success_by_os(t.payments, t.user_events, t.devices)


def weakest_conversion_segments(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the five cities, platforms and customer segments with the lowest conversion."""
    t = Tables(spark, root)
    return marts.weakest_conversion_segments(t.user_events, t.customers, t.regions, t.devices)


def replication_latency_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Stores a summary of replication latency per table and day; answers days, weeks and months from them."""
    t = Tables(spark, root)
    cols = ["seq", "commit_ts", "apply_ts"]
    changes = t.account_changes.select(F.lit("accounts").alias("table_name"), *cols).unionByName(
        t.order_changes.select(F.lit("orders").alias("table_name"), *cols))
    daily = files.write_table(sketches.daily_latencies(changes), job_dir(spark, "latency_sketches"))
    return sketches.latency_ranges(daily)


def shared_customers(spark: SparkSession, root: str) -> DataFrame:
    """Stores the customers of every segment and day as sets; answers what segments share from them."""
    t = Tables(spark, root)
    daily = files.write_table(sketches.daily_customers(t.user_events, t.devices, t.merchants), job_dir(spark, "customer_sketches"))
    return sketches.shared_customers(daily)
