"""Streaming KPIs kept current from the event feed: per-minute activity and daily active users.

A distinct count needs to know what was counted before. Each micro-batch
reduces its events to the keys it counts (window, kind, value), drops those
that earlier batches stored for the same dates, stores the rest and adds their
number to the windows' counts. Events may thus arrive in any order, late by any
time and more than once: the result equals the batch query over all of them.

Keys and counts are stored by batch id. A batch replayed after a failure sees
only what came before it and rewrites its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expr import ACTIVE_EVENT_TYPES, event_kind, minute, pct, ts_literal
from ..sources import files
from ..sources.ledger import Ledger


def event_time(ntz) -> F.Column:
    """A wall-clock (NTZ) time as the instant with the same UTC wall clock.

    Watermarks need zoned timestamps. Casting would read the wall clock in the
    session zone and shift day windows off calendar days; counting
    microseconds from the NTZ epoch does not depend on the session zone.
    """
    micros = F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01 00:00:00"), ntz)
    return F.timestamp_micros(micros)


def activity_keys(events: DataFrame) -> DataFrame:
    """What the per-minute trend counts: active users, login sessions and purchase sessions."""
    kind = event_kind()
    keys = F.array(
        F.struct(F.lit("active_users").alias("kind"), F.col("customer_id").cast("string").alias("value")),
        F.struct(F.lit("login_sessions").alias("kind"), F.when(kind == "login", F.col("session_id")).alias("value")),
        F.struct(
            F.lit("purchase_sessions").alias("kind"),
            F.when(kind == "purchase_completed", F.col("session_id")).alias("value"),
        ),
    )
    return events.select(minute("event_ts").alias("window"), F.inline(keys))


def daily_user_keys(events: DataFrame) -> DataFrame:
    """What daily active users count: customers with an event that shows activity."""
    return events.where(event_kind().isin(*ACTIVE_EVENT_TYPES)).select(
        F.date_trunc("day", "event_ts").cast("timestamp_ntz").alias("window"),
        F.lit("daily_active_users").alias("kind"),
        F.col("customer_id").cast("string").alias("value"),
    )


def run_counts(spark: SparkSession, keys: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Count distinct `keys` (window, kind, value) of a stream into a table under `out`; returns the query.

    With `available_now` the query processes everything present and stops;
    otherwise it keeps running. Restarting with the same checkpoint resumes.
    """
    counted, counts = Ledger(spark, os.path.join(out, "keys"), "window timestamp_ntz, kind string, value string"), os.path.join(out, "counts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        new = batch.where("window is not null and value is not null").distinct()
        new = new.withColumn("place", F.to_date("window").cast("string")).persist()
        dates = [r.place for r in new.select("place").distinct().collect()]
        fresh = new.join(counted.rows(dates, version), new.columns, "left_anti").persist()
        added = fresh.groupBy("window", "kind").agg(F.count(F.lit(1)).alias("n"))
        if dates:
            counted.add(fresh, dates, version)
        last = files.latest_version(spark, counts, before=version)
        if last is not None:
            added = files.read_version(spark, counts, last).unionByName(added)
        files.publish_version(added.groupBy("window", "kind").agg(F.sum("n").alias("n")), counts, version)
        fresh.unpersist()
        new.unpersist()

    writer = keys.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _counts(spark: SparkSession, out: str, kinds: list[str]) -> DataFrame:
    table = os.path.join(out, "counts")
    version = files.latest_version(spark, table)
    if version is None:
        rows = spark.createDataFrame([], "window timestamp_ntz, kind string, n bigint")
    else:
        rows = files.read_version(spark, table, version)
    count = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(k) for k in kinds]
    return rows.groupBy("window").agg(*count)


def read_activity_trend(spark: SparkSession, out: str) -> DataFrame:
    """Per-minute active users, login and purchase sessions and their ratio, as counted so far."""
    names = ["active_users", "login_sessions", "purchase_sessions"]
    return _counts(spark, out, names).select(
        F.col("window").alias("metric_minute"),
        *names,
        pct("purchase_sessions", "login_sessions").alias("conversion_rate_pct"),
    )


def read_daily_active_users(spark: SparkSession, out: str) -> DataFrame:
    """Daily active users as counted so far."""
    return _counts(spark, out, ["daily_active_users"]).select(
        F.to_date("window").alias("metric_date"), "daily_active_users"
    )
