"""Pipeline health: poll lag, change latency, load statistics, reconciliation and alerts."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import (
    clean_status,
    count_if,
    day,
    micros_between,
    round_ratio,
    seconds_3,
    ts_literal,
)
from ..operators.quality import event_reasons
from .kpis import _as_datetime, freshness
from .replication import age_summary


def row_lag(txns: DataFrame, as_of, lookback_sec: int = 120, n: int = 10) -> DataFrame:
    """The n highest-id transactions newer than `as_of - lookback` with their age when polled."""
    at = _as_datetime(as_of)
    t = ts_literal(at)
    return (
        txns.where(F.col("event_ts") > ts_literal(at - timedelta(seconds=lookback_sec)))
        .orderBy(F.desc("transaction_id"))
        .limit(n)
        .select(
            "transaction_id",
            "transaction_status",
            "channel",
            "amount",
            F.col("event_ts").alias("source_event_ts"),
            t.alias("target_seen_ts"),
            seconds_3(micros_between("event_ts", t)).alias("lag_sec"),
        )
    )


def lag_summary(txns: DataFrame, as_of, lookback_sec: int = 120) -> DataFrame:
    """Count, mean and maximum age of the transactions newer than `as_of - lookback`.

    This is a row's age at poll time: under steady writes its mean is about
    half the look-back even with instant replication. `cdc_latency` measures
    the replication delay itself.
    """
    at = _as_datetime(as_of)
    recent = txns.where(F.col("event_ts") > ts_literal(at - timedelta(seconds=lookback_sec)))
    return age_summary(recent, as_of, "recent_transactions")


def cdc_latency(
    changes: DataFrame, as_of, period_sec: int = 10, lookback_sec: int = 300
) -> DataFrame:
    """Commit-to-apply and commit-to-capture latency per period of apply time.

    `changes` is the union of the change logs' clock columns. Rows applied in
    the look-back are deduplicated by seq (at-least-once delivery) before
    counting.
    """
    at = _as_datetime(as_of)
    recent = (
        changes.where(
            F.col("apply_ts").isNotNull()
            & (F.col("apply_ts") > ts_literal(at - timedelta(seconds=lookback_sec)))
            & (F.col("apply_ts") <= ts_literal(at))
        )
        .select("seq", "commit_ts", "capture_ts", "apply_ts")
        .dropDuplicates(["seq"])
    )
    target = micros_between("commit_ts", "apply_ts")
    source = micros_between("commit_ts", "capture_ts")
    return (
        recent.groupBy(F.window("apply_ts", f"{period_sec} seconds").start.alias("period_start"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.sum(target).alias("_t_sum"),
            F.max(target).alias("_t_max"),
            F.sum(source).alias("_s_sum"),
            F.count(source).alias("_s_n"),
        )
        .select(
            "period_start",
            "changes",
            round_ratio("_t_sum", F.col("changes") * F.lit(1_000_000), 3).alias("avg_target_latency_sec"),
            seconds_3("_t_max").alias("max_target_latency_sec"),
            round_ratio("_s_sum", F.col("_s_n") * F.lit(1_000_000), 3).alias("avg_source_latency_sec"),
        )
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (repeated rows included)."""
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("rows_")).select(F.lit(name).alias("table_name"), "rows_")
        out = c if out is None else out.unionByName(c)
    return out


def replication_stats(logs: dict[str, DataFrame], start_seq: int) -> DataFrame:
    """Per replicated table: changes by operation, applied and pending, and commit times."""
    out = None
    for name, log in logs.items():
        per_seq = log.groupBy("seq").agg(
            F.first("op").alias("op"),
            F.max(F.col("apply_ts").isNotNull()).alias("applied"),
            F.min("commit_ts").alias("commit_ts"),
        )
        s = per_seq.agg(
            F.count(F.lit(1)).alias("changes"),
            count_if(F.col("op") == "I").alias("inserts"),
            count_if(F.col("op") == "U").alias("updates"),
            count_if(F.col("op") == "D").alias("deletes"),
            count_if(F.col("applied")).alias("applied_changes"),
            count_if(~F.col("applied")).alias("pending_changes"),
            F.min(F.when(F.col("seq") > F.lit(start_seq), F.col("commit_ts"))).alias("cdc_start_ts"),
            F.min("commit_ts").alias("first_commit_ts"),
            F.max("commit_ts").alias("last_commit_ts"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = s if out is None else out.unionByName(s)
    return out


def freshness_sla(
    user_events: DataFrame, txns: DataFrame, payments: DataFrame, as_of, sla_sec: int = 300
) -> DataFrame:
    """Freshness per fact table against the SLA (met below it) and the alert (above it)."""
    f = freshness(user_events, txns, payments, as_of)
    sec = F.col("freshness_sec")
    return f.select(
        "table_name",
        "freshness_sec",
        round_ratio(sec, F.lit(60), 2).alias("freshness_min"),
        (sec < F.lit(sla_sec)).alias("sla_met"),
        (sec > F.lit(sla_sec)).alias("alert"),
    )


def daily_controls(df: DataFrame, amount: str | None, status: str) -> DataFrame:
    """Per day: rows, amount sum and rows per normalised status, as (metric_date, check, value)."""
    d = day("event_ts").alias("metric_date")
    totals = df.groupBy(d).agg(
        F.count(F.lit(1)).cast("decimal(38,2)").alias("row_count"),
        *([F.sum(amount).cast("decimal(38,2)").alias("amount_sum")] if amount else []),
    )
    checks = ["row_count"] + (["amount_sum"] if amount else [])
    long = totals.select(
        "metric_date",
        F.inline(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("value")) for c in checks])),
    )
    by_status = df.groupBy(day("event_ts").alias("metric_date"), clean_status(status).alias("s")).agg(
        F.count(F.lit(1)).cast("decimal(38,2)").alias("value")
    ).select("metric_date", F.concat(F.lit("status:"), "s").alias("check"), "value")
    newest = df.agg(F.max("event_ts").alias("m")).select(
        F.lit(None).cast("date").alias("metric_date"),
        F.lit("newest_event_micros").alias("check"),
        F.unix_micros(F.col("m").cast("timestamp")).cast("decimal(38,2)").alias("value"),
    )
    return long.unionByName(by_status).unionByName(newest)


def reconcile(
    source: DataFrame,
    target: DataFrame,
    table_name: str,
    amount: str | None,
    status: str,
    tolerance: float = 0.0,
) -> DataFrame:
    """Compare control totals of a source table and its replica; only differences are reported.

    Checks per day: row count, amount sum and rows per status, plus the
    newest event time. A day present on one side only is reported with the
    other side NULL (a one-sided day). `tolerance` is the absolute
    difference still accepted.
    """
    s = daily_controls(source, amount, status).withColumnRenamed("value", "source_value")
    t = daily_controls(target, amount, status).withColumnRenamed("value", "target_value")
    keys = ["metric_date", "check"]
    j = s.alias("s").join(
        t.alias("t"),
        F.col("s.metric_date").eqNullSafe(F.col("t.metric_date")) & (F.col("s.check") == F.col("t.check")),
        "full",
    ).select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"t.{k}")).alias(k) for k in keys],
        "source_value",
        "target_value",
    )
    # On a day that both sides have, a status that one side lacks is a count of 0.
    days = [d.where("check = 'row_count'").select("metric_date") for d in (s, t)]
    both = days[0].intersect(days[1]).withColumn("both", F.lit(True))
    none = F.when(F.col("both") & F.col("check").startswith("status:"), F.lit(0))
    j = j.join(both, "metric_date", "left").select(
        *keys, *(F.coalesce(v, none).alias(v) for v in ("source_value", "target_value"))
    )
    diff = F.col("target_value") - F.col("source_value")
    return (
        j.withColumn("difference", diff)
        .withColumn(
            "status",
            F.when(F.col("source_value").isNull(), "target_only")
            .when(F.col("target_value").isNull(), "source_only")
            .when(F.abs(diff) > F.lit(tolerance), "mismatch"),
        )
        .where(F.col("status").isNotNull())
        .select(
            F.lit(table_name).alias("table_name"),
            "metric_date",
            "check",
            F.col("source_value").cast("double").alias("source_value"),
            F.col("target_value").cast("double").alias("target_value"),
            F.col("difference").cast("double").alias("difference"),
            "status",
        )
    )


def task_alert(reports: DataFrame) -> DataFrame:
    """Tasks whose latest report says anything but running."""
    latest = reports.groupBy("task_id").agg(F.max_by("task_status", F.struct("reported_ts", "report_id")).alias("now"))
    stopped = F.count_if(F.coalesce(F.lower(F.trim("now")), F.lit("")) != "running")
    return latest.agg(F.when(F.count(F.lit(1)) > 0, stopped).alias("value"))


def latency_alert(changes: DataFrame, as_of, minutes: int = 5) -> DataFrame:
    """The lowest mean latency in seconds of the last `minutes` minutes; null if one has no applied change.

    If even the lowest exceeds a limit, latency has been over it all the time.
    """
    age = micros_between("apply_ts", ts_literal(_as_datetime(as_of)))
    recent = changes.where((age >= 0) & (age < minutes * 60_000_000)).dropDuplicates(["seq"])
    by_minute = recent.groupBy(F.floor(age / 60_000_000).alias("minute")).agg(
        (F.avg(micros_between("commit_ts", "apply_ts")) / 1_000_000).alias("mean")
    )
    return by_minute.agg(F.when(F.count(F.lit(1)) == minutes, F.min("mean")).alias("value"))


def freshness_alert(facts: list[DataFrame], as_of) -> DataFrame:
    """Age in whole seconds of the stalest table's newest event; null if a table has none."""
    at = ts_literal(_as_datetime(as_of))
    ages = [f.agg(F.timestamp_diff("SECOND", F.max("event_ts"), at).alias("age")) for f in facts]
    return reduce(DataFrame.unionByName, ages).agg(F.when(F.count("age") == len(facts), F.max("age")).alias("value"))


def copies_alert(txns: DataFrame, payments: DataFrame, copies: DataFrame) -> DataFrame:
    """Rows that the target has too few or too many of, both tables together; null if a table is empty."""
    one = F.count(F.lit(1))
    there = copies.agg(one.alias("all"), F.count_if(F.col("txn").isNotNull()).alias("t"), F.count_if(F.col("payment").isNotNull()).alias("p"))
    counts = txns.agg(one.alias("txns")).join(payments.agg(one.alias("payments"))).join(there)
    missing = F.abs(F.col("txns") - F.col("t")) + F.abs(F.col("payments") - F.col("p"))
    return counts.select(F.when(F.least("txns", "payments", "all") > 0, missing).alias("value"))


def rejected_alert(events: DataFrame) -> DataFrame:
    """Distinct events that fail the checks of the ingest; null without events."""
    bad = F.when(F.size("reasons") > 0, F.col("event_id"))
    return event_reasons(events).agg(F.when(F.count(F.lit(1)) > 0, F.count_distinct(bad)).alias("value"))


def evaluate_alerts(
    reports: DataFrame, changes: DataFrame, events: DataFrame, txns: DataFrame, payments: DataFrame, copies: DataFrame, as_of
) -> DataFrame:
    """The five alert rules, a row each: rule, value, firing (value above its limit; null if there is no value)."""
    rules = [
        ("task_status", 0, task_alert(reports)),
        ("latency", 60, latency_alert(changes, as_of)),
        ("freshness", 300, freshness_alert([events, txns, payments], as_of)),
        ("reconciliation", 0, copies_alert(txns, payments, copies)),
        ("failed_records", 0, rejected_alert(events)),
    ]
    rows = [
        value.select(F.lit(rule).alias("rule"), F.col("value").cast("double").alias("value"), (F.col("value") > limit).alias("firing"))
        for rule, limit, value in rules
    ]
    return reduce(DataFrame.unionByName, rows)
