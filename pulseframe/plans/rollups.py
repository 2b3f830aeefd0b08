"""Dashboard roll-ups: KPI results aggregated again for headline tiles and charts.

These keep the dashboard's arithmetic on purpose: daily distinct counts are
summed into user-days and daily rates are averaged without weights. The
marts module recomputes the same measures from the facts where a true
figure is wanted.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import ACTIVE_EVENT_TYPES, FUNNEL_STEPS, clean_status, day, event_kind, ts_literal
from . import kpis


def headline_metrics(
    user_events: DataFrame, payments: DataFrame, txns: DataFrame, as_of
) -> DataFrame:
    """One row: each headline measure from its own latest day, and the smallest freshness.

    The daily KPI rows (one per day) and the three freshness rows are unioned
    and reduced by one aggregate; `max_by` skips rows of other sources, whose
    ordering date is NULL.
    """
    rows = kpis.signals_union(
        dau=kpis.daily_active_users(user_events).select(
            F.col("metric_date").alias("d_dau"), "daily_active_users"),
        conv=kpis.conversion_rate(user_events).select(
            F.col("metric_date").alias("d_conv"), "conversion_rate_pct"),
        rate=kpis.payment_success_rate(payments).select(
            F.col("metric_date").alias("d_rate"), "success_rate_pct"),
        value=kpis.reconciliation_daily(txns).select(
            F.col("metric_date").alias("d_value"), "gross_transaction_value"),
        fresh=kpis.freshness(user_events, txns, payments, as_of).select("freshness_sec"),
    )
    return rows.agg(
        F.max_by("daily_active_users", "d_dau").alias("daily_active_users"),
        F.max_by("conversion_rate_pct", "d_conv").alias("conversion_rate_pct"),
        F.max_by("success_rate_pct", "d_rate").alias("success_rate_pct"),
        F.max_by("gross_transaction_value", "d_value").alias("gross_transaction_value"),
        F.min("freshness_sec").alias("freshness_sec"),
    )


def recent_transactions(txns: DataFrame, n: int = 25) -> DataFrame:
    """The n highest transaction ids, newest first (a top-k, planned as TakeOrderedAndProject)."""
    return (
        txns.select(
            "transaction_id",
            "customer_id",
            "merchant_id",
            "amount",
            "transaction_status",
            "channel",
            "event_ts",
        )
        .orderBy(F.desc("transaction_id"))
        .limit(n)
    )


def _failed(payments: DataFrame) -> DataFrame:
    return payments.where(clean_status("payment_status") == "FAILED").withColumn(
        "failure_reason", F.coalesce("failure_reason", F.lit("UNKNOWN"))
    )


def failure_totals(payments: DataFrame) -> DataFrame:
    """Failed attempts per failure reason over the whole period."""
    return _failed(payments).groupBy("failure_reason").agg(F.count(F.lit(1)).alias("failed_payments"))


def failures_by_reason_and_method(payments: DataFrame) -> DataFrame:
    """Failed attempts per failure reason and payment method over the whole period."""
    return (
        _failed(payments)
        .groupBy("failure_reason", "payment_method")
        .agg(F.count(F.lit(1)).alias("failed_payments"))
    )


def latest_funnel(user_events: DataFrame) -> DataFrame:
    """The latest day's five funnel counts as five ordered rows; none for an empty feed.

    The latest day is one number, found first; it then bounds the scan as a
    literal range, which reaches the Parquet reader as a pushed filter.
    """
    latest = user_events.agg(F.max(day("event_ts"))).first()[0]
    kind = event_kind()
    if latest is None:
        return user_events.sparkSession.createDataFrame([], "step_no int, step string, sessions bigint")
    start = datetime(latest.year, latest.month, latest.day)
    day_events = user_events.where(
        (F.col("event_ts") >= ts_literal(start)) & (F.col("event_ts") < ts_literal(start + timedelta(days=1)))
    )
    per_session = day_events.groupBy("session_id").agg(
        *[F.max(kind == name).alias(f"s{no}") for no, name in FUNNEL_STEPS]
    )
    counts = per_session.agg(
        *[F.count(F.when(F.col(f"s{no}"), 1)).alias(f"s{no}") for no, _ in FUNNEL_STEPS]
    )
    steps = F.array(
        *[
            F.struct(
                F.lit(no).alias("step_no"), F.lit(name).alias("step"), F.col(f"s{no}").alias("sessions")
            )
            for no, name in FUNNEL_STEPS
        ]
    )
    return counts.select(F.inline(steps)).orderBy("step_no")


def _active_customer_days(user_events: DataFrame) -> DataFrame:
    return (
        user_events.where(event_kind().isin(*ACTIVE_EVENT_TYPES))
        .select(day("event_ts").alias("metric_date"), "customer_id")
        .distinct()
    )


def active_users_by_city(user_events: DataFrame, customers: DataFrame, regions: DataFrame) -> DataFrame:
    """User-days per city name: daily active customers summed over all days."""
    return (
        _active_customer_days(user_events)
        .join(customers.select("customer_id", "region_id"), "customer_id")
        .join(regions.select("region_id", "city"), "region_id")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def city_payment_ranking(geo: DataFrame) -> DataFrame:
    """City-day rows of the city segmentation, worst payment success rate first, NULL last."""
    return geo.select(
        "city", "payment_attempts", "successful_payments", "payment_success_rate_pct"
    ).orderBy(F.asc_nulls_last("payment_success_rate_pct"), "city")


def geo_summary(geo_all: DataFrame) -> DataFrame:
    """Per city: summed daily active users and the unweighted mean of daily success rates."""
    return geo_all.groupBy("country", "state", "city").agg(
        F.sum("active_users").alias("active_users"),
        F.avg("payment_success_rate_pct").alias("avg_payment_success_rate_pct"),
    )


def device_summary(device_conv: DataFrame) -> DataFrame:
    """Per device type and OS: summed daily users and the unweighted mean of daily rates."""
    return device_conv.groupBy("device_type", "os").agg(
        F.sum("login_users").alias("login_users"),
        F.sum("converted_users").alias("converted_users"),
        F.avg("conversion_rate_pct").alias("avg_conversion_rate_pct"),
    )


_AGGREGATES = {"sum": F.sum, "avg": F.avg, "average": F.avg, "min": F.min, "max": F.max}
_GRAINS = {"day": "1 day", "minute": "1 minute", "hour": "1 hour"}


def default_aggregate(column: str) -> str:
    """The aggregate a visual uses when none is chosen: rates, shares and latencies average, counts add."""
    return "avg" if column.endswith(("_pct", "_ms", "_sec", "_rate")) else "sum"


def aggregate_dataset(
    df: DataFrame,
    dimensions: list[str],
    measures: dict[str, str | list[str]] | list[str],
    grain: str | None = "day",
    time_col: str = "event_ts",
) -> DataFrame:
    """Generic dashboard visual: measures aggregated by dimensions at a time grain.

    `measures` maps a column to one aggregate or a list of them (sum, avg,
    min, max); a plain list of columns takes each column's default aggregate.
    Output columns are named `<agg>_<column>`; the time bucket is
    `period_start` (TIMESTAMP_NTZ) unless `grain` is None.
    """
    if not isinstance(measures, dict):
        measures = {m: default_aggregate(m) for m in measures}
    keys = []
    if grain is not None:
        keys.append(F.window(F.col(time_col), _GRAINS[grain]).start.alias("period_start"))
    keys += [F.col(d) for d in dimensions]
    aggs = []
    for column, how in measures.items():
        for h in [how] if isinstance(how, str) else how:
            aggs.append(_AGGREGATES[h.lower()](column).alias(f"{h.lower()}_{column}"))
    return df.groupBy(*keys).agg(*aggs)
